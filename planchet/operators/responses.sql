-- Each call once, the successful ones, and one "listed" row for every item that gives an id.
recorded AS MATERIALIZED (
    SELECT DISTINCT *,
           CASE WHEN status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*[\[{]\s*[^\s\]}]') THEN body END
               AS answer
    FROM api_calls
),
successful AS (SELECT * FROM recorded WHERE answer IS NOT NULL),
offer AS MATERIALIZED (
    SELECT * EXCLUDE (item), [
        offered FOR offered IN json_extract(item, ['$.id', '$.type_id', '$.typeId'])::VARCHAR[]
        IF offered NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{}')
    ][1] AS offered
    FROM (
        SELECT run_id, call_seq, called_at, kind, strategy, page, unnest(CASE 'ARRAY'
            WHEN json_type(answer) THEN json_extract(answer, '$[*]')
            WHEN json_type(answer, '$.types') THEN json_extract(answer, '$.types[*]')
            WHEN json_type(answer, '$.data') THEN json_extract(answer, '$.data[*]')
            WHEN json_type(answer, '$.results') THEN json_extract(answer, '$.results[*]')
            WHEN json_type(answer, '$.items') THEN json_extract(answer, '$.items[*]') END) AS item
        FROM successful WHERE kind IN ('page', 'fallback')
    )
),
listed AS MATERIALIZED (
    SELECT * EXCLUDE (offered), CASE
        WHEN regexp_full_match(offered, '-?\d+|"[+-]?\d+"') THEN TRY_CAST(trim(offered, '"') AS BIGINT)
        ELSE TRY_CAST(trunc(TRY_CAST(offered AS DOUBLE)) AS BIGINT) END AS api_id
    FROM offer WHERE api_id <> 0
)
