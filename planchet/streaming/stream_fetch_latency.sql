WITH ${responses},
fetched AS (
    SELECT run_id, call_seq, called_at, TRY_CAST(value AS BIGINT) AS api_id
    FROM successful WHERE kind = 'detail' AND regexp_full_match(value, '\d{1,18}')
)
SELECT f.run_id, f.call_seq, f.api_id, l.call_seq AS origin_seq, l.strategy AS origin_strategy,
       date_diff('microsecond', l.called_at, f.called_at) / 1e6 AS wait_seconds
FROM fetched f LEFT JOIN listed l ON l.run_id = f.run_id AND l.api_id = f.api_id AND l.call_seq < f.call_seq
QUALIFY row_number() OVER (PARTITION BY f.run_id, f.call_seq ORDER BY l.call_seq) = 1
