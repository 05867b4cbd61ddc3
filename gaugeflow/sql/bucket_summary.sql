SELECT CAST((b.lo - 1748736000) // 3600 AS BIGINT) AS bucket, max(p.ts) AS x,
       max(p.value) AS max_y, min(p.value) AS min_y,
       avg(CAST(p.value AS DOUBLE)) AS mean_y,
       CAST(max(p.value) - min(p.value) AS FLOAT) AS range_y
FROM (SELECT range AS lo FROM range(1748736000, 1751328000, 3600)) b
JOIN typed_store p ON p.ts BETWEEN b.lo AND b.lo + 3600
WHERE p.family = 'data' AND p.qualifier = 'tank-main-level'
  AND p.ts >= 1748736000 AND p.ts < 1751328000
GROUP BY b.lo
