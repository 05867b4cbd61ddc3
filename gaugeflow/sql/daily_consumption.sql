, seconds AS (
    SELECT second AS ts, family, qualifier, CAST(value AS DOUBLE) AS value
    FROM (SELECT *, row_number() OVER (PARTITION BY second, family, qualifier
                                       ORDER BY (second = ts) DESC, ts DESC) AS place
          FROM (SELECT *, CASE WHEN ts BETWEEN 1000000000000 AND 9999999999999 THEN ts // 1000
                               ELSE ts END AS second
                FROM typed_store))
    WHERE place = 1 AND is_num AND isfinite(value) AND value >= 0 AND qualifier LIKE '%-total'
),
stretches AS (
    SELECT family, qualifier, ts AS t1, value AS v1, lag(ts) OVER one AS t0, lag(value) OVER one AS v0
    FROM seconds WINDOW one AS (PARTITION BY family, qualifier ORDER BY ts)
)
SELECT family, qualifier, CAST(make_timestamp(d * 1000000) AS DATE) AS day,
       sum((CASE WHEN v1 < v0 THEN v1 ELSE v1 - v0 END)
           * (least(t1, d + 86400) - greatest(t0, d)) / (CAST(t1 AS DOUBLE) - t0)) AS amount
FROM stretches JOIN (SELECT UNNEST(range(1748736000, 1751328000, 86400)) AS d) ON t0 < d + 86400 AND t1 > d
GROUP BY family, qualifier, d
