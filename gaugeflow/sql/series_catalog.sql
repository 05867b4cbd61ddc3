SELECT family, qualifier, family || ':' || qualifier AS series, count(*) AS cells,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM store GROUP BY family, qualifier
