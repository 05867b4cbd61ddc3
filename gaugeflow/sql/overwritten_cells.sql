SELECT ts, family, qualifier, count(*) AS writes,
       max(CASE WHEN first_rank = 1 THEN raw END) AS first_raw,
       max(CASE WHEN last_rank = 1 THEN raw END) AS final_raw
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY ts, family, qualifier ORDER BY seq, pos) AS first_rank,
        row_number() OVER (PARTITION BY ts, family, qualifier ORDER BY seq DESC, pos DESC) AS last_rank
    FROM parsed)
GROUP BY ts, family, qualifier
HAVING count(*) > 1
