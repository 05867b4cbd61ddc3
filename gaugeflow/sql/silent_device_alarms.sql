SELECT topic, received_at AS silent_since, received_at + INTERVAL 6 HOUR AS alarm_at, back_at
FROM (SELECT topic, received_at, lead(received_at) OVER (PARTITION BY topic ORDER BY received_at) AS back_at,
             (SELECT max(received_at) FROM subscribed) AS now
      FROM subscribed)
WHERE coalesce(back_at, now) > received_at + INTERVAL 6 HOUR
