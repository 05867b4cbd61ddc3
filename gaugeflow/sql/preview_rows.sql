SELECT ts, family, qualifier, raw FROM store
WHERE family IN ('data', 'tele')
  AND ts IN (SELECT DISTINCT ts FROM store
             WHERE family IN ('data', 'tele') AND ts >= 1748736000
             ORDER BY ts LIMIT 100)
