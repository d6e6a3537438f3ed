WITH ${responses},
element AS (
    SELECT run_id, call_seq, generate_subscripts(elements, 1)::INT AS item_no, unnest(elements) AS item
    FROM (
        SELECT *, json_extract(answer, '$[*]') || json_extract(answer, '$.issuers[*]') AS elements
        FROM successful WHERE kind = 'issuers'
    )
)
SELECT run_id, call_seq, item_no, item ->> '$.code' AS code
FROM element WHERE json_type(item, '$.code') = 'VARCHAR' AND code <> ''
