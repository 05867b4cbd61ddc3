SELECT m.topic, count(DISTINCT m.seq) AS messages
FROM messages m LEFT JOIN topic_match t ON m.topic = t.topic
WHERE t.hit IS NOT TRUE
GROUP BY m.topic
