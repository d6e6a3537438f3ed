-- The "pool" that results from topping up the ids in "sampled".
offered_id AS (
    SELECT run_id, api_id, page, call_seq
    FROM listed ANTI JOIN sampled USING (run_id, api_id)
    WHERE kind = 'fallback' AND page BETWEEN 1 AND 20
    QUALIFY row_number() OVER (PARTITION BY run_id, api_id ORDER BY page, call_seq) = 1
),
fallback_call AS (
    SELECT run_id, call_seq, (SELECT count(*) FROM sampled s WHERE s.run_id = o.run_id) AS start_size,
           sum(added) OVER (PARTITION BY run_id ORDER BY page, call_seq) - added AS added_before
    FROM (SELECT run_id, page, call_seq, count(*) AS added FROM offered_id GROUP BY ALL) o
),
pool AS (
    SELECT run_id, api_id, NULL::INT AS fallback_page FROM sampled
    UNION ALL
    SELECT run_id, api_id, page FROM offered_id JOIN fallback_call USING (run_id, call_seq)
    WHERE start_size < 200 AND start_size + added_before <= 1000
)
