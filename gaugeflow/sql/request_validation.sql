SELECT request_id,
    CASE
        WHEN series IS NULL OR len(list_filter(selectors, lambda s:
                CASE WHEN s = '' THEN 1
                     WHEN regexp_replace(s, ':+$', '') = '' THEN 0
                     ELSE len(string_split(regexp_replace(s, ':+$', ''), ':')) END < 2)) > 0
            THEN 'bad_series'
        WHEN start_value IS NULL THEN 'bad_start'
        WHEN stop_value IS NULL THEN 'bad_stop'
        WHEN length_value IS NULL OR length_value <= 0 THEN 'bad_length'
        WHEN aggregator NOT IN ('Max', 'Min', 'Mean', 'Range') THEN 'unknown_aggregator'
    END AS reason,
    start_value AS start, stop_value AS stop, length_value AS length,
    coalesce(connection = 'Async', false) AS async
FROM (
    SELECT *,
        CASE WHEN series = '' THEN ['']
             WHEN regexp_replace(series, ',+$', '') = '' THEN []
             ELSE string_split(regexp_replace(series, ',+$', ''), ',') END AS selectors,
        CASE WHEN regexp_full_match(start_arg, '[+-]?[0-9]+') THEN TRY_CAST(start_arg AS BIGINT)
             ELSE CAST(epoch(try_strptime(start_arg || ' +00:00', '%d/%m/%Y %I:%M:%S %p %z')) AS BIGINT)
        END AS start_value,
        CASE WHEN regexp_full_match(stop_arg, '[+-]?[0-9]+') THEN TRY_CAST(stop_arg AS BIGINT)
             ELSE CAST(epoch(try_strptime(stop_arg || ' +00:00', '%d/%m/%Y %I:%M:%S %p %z')) AS BIGINT)
        END AS stop_value,
        CASE WHEN regexp_full_match(length_arg, '[+-]?[0-9]+') THEN TRY_CAST(length_arg AS BIGINT)
        END AS length_value
    FROM query_requests)
