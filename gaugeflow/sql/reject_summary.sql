SELECT reason, count(DISTINCT seq) AS messages FROM checked
WHERE reason IS NOT NULL GROUP BY reason
