SELECT ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY ts ORDER BY family, qualifier) AS rn
    FROM typed_store
    WHERE ts >= 1748736000 AND ts < 1751328000
      AND ((family = 'tele' AND qualifier = 'gw-main-rssi')
        OR (family = 'data' AND qualifier = 'tank-main-level')))
WHERE rn = 1
