SELECT s.topic, count(*) AS messages, max(s.received_at) AS last_received_at,
       max(CASE WHEN c.reason IS NULL THEN CAST(c.f[1] AS BIGINT) END) AS last_key
FROM subscribed s JOIN checked c ON s.seq = c.seq
GROUP BY s.topic
