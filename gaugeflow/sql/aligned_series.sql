, seconds AS (
    SELECT second AS ts, family, qualifier, value
    FROM (SELECT *, row_number() OVER (PARTITION BY second, family, qualifier
                                       ORDER BY (second = ts) DESC, ts DESC) AS place
          FROM (SELECT *, CASE WHEN ts BETWEEN 1000000000000 AND 9999999999999 THEN ts // 1000
                               ELSE ts END AS second
                FROM typed_store))
    WHERE place = 1 AND is_num AND isfinite(value)
),
a AS (SELECT ts, value FROM seconds WHERE family = 'data' AND qualifier = 'tank-main-level'
      AND ts >= 1748736000 AND ts < 1751328000),
b AS (SELECT ts, CAST(value AS DOUBLE) AS value FROM seconds WHERE family = 'tele' AND qualifier = 'gw-main-rssi'),
near AS (
    SELECT a.ts, a.value AS a, p.ts AS ts0, p.value AS v0, n.ts AS ts1, n.value AS v1
    FROM a ASOF LEFT JOIN b p ON a.ts >= p.ts ASOF LEFT JOIN b n ON a.ts <= n.ts
)
SELECT ts, a, CASE WHEN ts0 = ts1 THEN v0 ELSE v0 + (v1 - v0) * (ts - ts0) / (ts1 - ts0) END AS b,
       ts1 - ts0 AS gap_seconds
FROM near
