SELECT second AS ts, family, qualifier, raw, second // 86400 AS day
FROM (
    SELECT *, row_number() OVER (PARTITION BY second, family, qualifier
                                 ORDER BY (second = ts) DESC, ts DESC) AS place
    FROM (SELECT *, CASE WHEN ts BETWEEN 1000000000000 AND 9999999999999 THEN ts // 1000
                         ELSE ts END AS second
          FROM store))
WHERE place = 1
