, seconds AS (
    SELECT second AS ts, family, qualifier, raw, is_num
    FROM (SELECT *, row_number() OVER (PARTITION BY second, family, qualifier
                                       ORDER BY (second = ts) DESC, ts DESC) AS place
          FROM (SELECT *, CASE WHEN ts BETWEEN 1000000000000 AND 9999999999999 THEN ts // 1000
                               ELSE ts END AS second
                FROM number_cells))
    WHERE place = 1
),
held AS (
    SELECT *, least(coalesce(lead(ts) OVER one, 1751328000), 1751328000) AS until, lag(raw) OVER one AS earlier
    FROM seconds WINDOW one AS (PARTITION BY family, qualifier ORDER BY ts)
)
SELECT family, qualifier, raw AS state, CAST(make_timestamp(d * 1000000) AS DATE) AS day,
       CAST(sum(least(until, d + 86400) - greatest(ts, d)) AS BIGINT) AS seconds,
       count(*) FILTER (ts >= d AND earlier IS DISTINCT FROM raw) AS entries
FROM held JOIN (SELECT UNNEST(range(1748736000, 1751328000, 86400)) AS d) ON ts < d + 86400 AND until > d
WHERE NOT is_num
GROUP BY family, qualifier, raw, d
