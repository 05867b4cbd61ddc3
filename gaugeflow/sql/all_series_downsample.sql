SELECT p.family, p.qualifier, CAST((b.lo - 1748736000) // 3600 AS BIGINT) AS bucket,
       max(p.ts) AS x, CAST(max(p.value) AS DOUBLE) AS y
FROM (SELECT range AS lo FROM range(1748736000, 1751328000, 3600)) b
JOIN typed_store p ON p.ts BETWEEN b.lo AND b.lo + 3600
WHERE p.ts >= 1748736000 AND p.ts < 1751328000
  AND (p.family, p.qualifier) NOT IN (
      SELECT (family, qualifier) FROM typed_store
      WHERE ts >= 1748736000 AND ts < 1751328000 AND NOT is_num)
GROUP BY p.family, p.qualifier, b.lo
