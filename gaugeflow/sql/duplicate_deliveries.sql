SELECT seq, any_value(topic) AS topic, any_value(payload) AS payload, count(*) AS deliveries
FROM sensor_messages GROUP BY seq HAVING count(*) > 1
