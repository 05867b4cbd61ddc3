WITH
patterns AS (
    SELECT DISTINCT string_split(pattern, '/') AS pl
    FROM topic_filters WHERE enabled
),
shapes AS (
    SELECT CASE WHEN pl[len(pl)] = '#' THEN pl[1:len(pl) - 1] ELSE pl END AS body,
           pl[len(pl)] = '#' AS multi
    FROM patterns
),
messages AS (
    SELECT DISTINCT seq, topic, payload, received_at FROM sensor_messages
),
topic_match AS (
    SELECT m.topic,
           bool_or(CASE WHEN s.multi THEN len(string_split(m.topic, '/')) >= len(s.body)
                        ELSE len(string_split(m.topic, '/')) = len(s.body) END
                   AND len(list_filter(range(1, len(s.body) + 1),
                        lambda i: s.body[i] <> '+'
                                  AND s.body[i] <> string_split(m.topic, '/')[i])) = 0) AS hit
    FROM (SELECT DISTINCT topic FROM messages WHERE topic IS NOT NULL) m, shapes s
    GROUP BY m.topic
),
subscribed AS (
    SELECT m.* FROM messages m JOIN topic_match t ON m.topic = t.topic WHERE t.hit
),
split_messages AS (
    SELECT seq, payload, received_at,
           string_split(regexp_replace(payload, ',+$', ''), ',') AS f
    FROM subscribed
),
checked AS (
    SELECT *,
        CASE
            WHEN payload IS NULL OR len(f) < 3 THEN 'too_few_fields'
            WHEN NOT regexp_full_match(f[1], '[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL
                THEN 'bad_key'
            WHEN NOT regexp_matches(f[2], ':[^:]') THEN 'bad_series'
            WHEN len(list_filter(f[3:], lambda x: NOT regexp_matches(x, ':[^:]'))) > 0
                THEN 'bad_pair'
            WHEN split_part(f[2], ':', 1) NOT IN (SELECT family FROM declared_families)
                THEN 'unknown_family'
        END AS reason
    FROM split_messages
),
parsed AS (
    SELECT seq, CAST(i - 1 AS INTEGER) AS pos, CAST(f[1] AS BIGINT) AS ts,
           split_part(f[2], ':', 1) AS family,
           split_part(f[2], ':', 2) || '-' || split_part(f[i], ':', 1) AS qualifier,
           split_part(f[i], ':', 2) AS raw,
           CAST(f[1] AS BIGINT) // 86400 AS day
    FROM (SELECT *, UNNEST(range(3, len(f) + 1)) AS i FROM checked WHERE reason IS NULL)
),
upserted AS (
    SELECT ts, family, qualifier, raw FROM (
        SELECT *, row_number() OVER (PARTITION BY ts, family, qualifier
                                     ORDER BY seq DESC, pos DESC) AS rn
        FROM parsed)
    WHERE rn = 1
),
snapshot_checked AS (
    SELECT DISTINCT row_key, family, qualifier, value, version,
        CASE
            WHEN NOT regexp_full_match(row_key, '[0-9]+') OR TRY_CAST(row_key AS BIGINT) IS NULL
                THEN 'bad_key'
            WHEN family NOT IN (SELECT family FROM declared_families) THEN 'unknown_family'
        END AS reason
    FROM cell_snapshot
),
snapshot_resolved AS (
    SELECT ts, family, qualifier, raw FROM (
        SELECT CAST(row_key AS BIGINT) AS ts, family, qualifier, value AS raw,
               row_number() OVER (PARTITION BY CAST(row_key AS BIGINT), family, qualifier
                                  ORDER BY version DESC, value DESC) AS rn
        FROM snapshot_checked WHERE reason IS NULL)
    WHERE rn = 1
),
store AS (
    SELECT ts, family, qualifier, raw, ts // 86400 AS day FROM upserted
    UNION ALL
    SELECT s.ts, s.family, s.qualifier, s.raw, s.ts // 86400 AS day
    FROM snapshot_resolved s
    WHERE NOT EXISTS (SELECT 1 FROM upserted u
                      WHERE u.ts = s.ts AND u.family = s.family AND u.qualifier = s.qualifier)
),
number_cells AS (
    SELECT *,
        regexp_full_match(raw, '[\x00-\x20]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[\x00-\x20]*') AS is_num,
        regexp_extract(raw, '^[\x00-\x20]*(?s:(.*?))[\x00-\x20]*$', 1) AS core
    FROM store
),
typed_store AS (
    SELECT ts, family, qualifier, raw, day, is_num,
        CASE
            WHEN NOT is_num THEN NULL
            WHEN regexp_full_match(lower(core), '[+-]?nan') THEN CAST('nan' AS FLOAT)
            WHEN regexp_full_match(lower(core), '\+?inf(inity)?') THEN CAST('inf' AS FLOAT)
            WHEN regexp_full_match(lower(core), '-inf(inity)?') THEN CAST('-inf' AS FLOAT)
            ELSE TRY_CAST(core AS FLOAT)
        END AS value
    FROM number_cells
),
