SELECT d.topic, d.day, count(*) AS messages, CAST(sum(d.copies - 1) AS BIGINT) AS repeats,
       count(*) FILTER (c.reason IS NOT NULL) AS rejected,
       count(*) FILTER (c.reason IS NULL
                        AND floor(epoch(c.received_at)) - TRY_CAST(c.f[1] AS BIGINT) > 3600) AS late,
       CAST(coalesce(sum(o.overwrites), 0) AS BIGINT) AS overwrites
FROM (
    SELECT seq, topic, CAST(received_at AS DATE) AS day, count(*) AS copies
    FROM sensor_messages WHERE topic IN (SELECT topic FROM topic_match WHERE hit)
    GROUP BY ALL) d
JOIN (SELECT DISTINCT * FROM checked) c ON c.seq = d.seq
LEFT JOIN (
    SELECT seq, count(*) AS overwrites
    FROM (SELECT seq, row_number() OVER (PARTITION BY ts, family, qualifier ORDER BY seq, pos) AS place
          FROM parsed)
    WHERE place > 1 GROUP BY seq) o ON o.seq = d.seq
GROUP BY d.topic, d.day
