SELECT m.moment, s.family, s.qualifier, max(s.ts) AS ts, arg_max(s.raw, s.ts) AS raw,
       m.moment - max(s.ts) AS age_seconds
FROM (SELECT UNNEST(range(1748736000, 1751328000, 3600)) AS moment) m
JOIN store s ON s.ts <= m.moment
GROUP BY m.moment, s.family, s.qualifier
