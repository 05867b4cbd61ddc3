SELECT seq, topic, payload, received_at FROM sensor_messages
