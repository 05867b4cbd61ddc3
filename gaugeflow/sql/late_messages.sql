SELECT DISTINCT c.seq, CAST(c.f[1] AS BIGINT) AS ts, c.received_at,
       CAST(floor(epoch(c.received_at)) AS BIGINT) - CAST(c.f[1] AS BIGINT) AS lag_seconds
FROM checked c
WHERE c.reason IS NULL
  AND CAST(floor(epoch(c.received_at)) AS BIGINT) - CAST(c.f[1] AS BIGINT) > 3600
