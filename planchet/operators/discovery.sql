-- Each run's sampled pages in order, with the new ids on each and the streak of barren pages that ends at it.
${responses},
first_listing AS (SELECT run_id, api_id, min(call_seq) AS call_seq FROM listed WHERE kind = 'page' GROUP BY ALL),
curve AS (
    SELECT run_id, call_seq, count(api_id) AS new_ids,
           (sum(count(api_id)) OVER (PARTITION BY run_id ORDER BY call_seq))::BIGINT AS pool_size
    FROM successful LEFT JOIN first_listing USING (run_id, call_seq)
    WHERE kind = 'page'
    GROUP BY run_id, call_seq
),
streaks AS (
    SELECT *, count(*) FILTER (new_ids = 0) OVER (PARTITION BY run_id, pool_size ORDER BY call_seq) AS streak FROM curve
)
