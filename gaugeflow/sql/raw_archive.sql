SELECT UNNEST(string_split(payload, chr(10))) AS value FROM subscribed WHERE payload IS NOT NULL
