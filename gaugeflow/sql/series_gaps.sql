SELECT family, qualifier, gap_start, gap_stop, gap_stop - gap_start AS gap_seconds
FROM (
    SELECT family, qualifier, ts AS gap_start,
           lead(ts) OVER (PARTITION BY family, qualifier ORDER BY ts) AS gap_stop
    FROM (
        SELECT family, qualifier, ts FROM store WHERE ts >= 1748736000 AND ts < 1751328000
        UNION
        SELECT DISTINCT family, qualifier, UNNEST([1748736000, 1751328000]) FROM store))
WHERE gap_stop - gap_start > 3600
