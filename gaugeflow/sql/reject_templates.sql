SELECT c.reason, regexp_replace(
           CASE WHEN split_part(m.topic, '/', 3) <> '' THEN replace(c.payload, split_part(m.topic, '/', 3), '<device>')
                ELSE c.payload END, '[0-9]+', '0', 'g') AS template,
       count(DISTINCT c.seq) AS messages, count(DISTINCT m.topic) AS topics,
       min(m.received_at) AS first_at, max(m.received_at) AS last_at
FROM checked c JOIN messages m ON m.seq = c.seq
WHERE c.reason IS NOT NULL
GROUP BY 1, 2
