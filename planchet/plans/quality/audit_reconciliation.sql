WITH logged AS (
    SELECT coin_api_id AS api_id, count(*) AS times, min(action_time) AS first_insert, max(action_time) AS last_insert
    FROM coin_audit WHERE action = 'INSERT' AND coin_api_id IS NOT NULL GROUP BY 1
)
SELECT DISTINCT api_id, coalesce(times, 0) AS inserts, first_insert, last_insert,
       CASE WHEN id IS NULL THEN 'deleted' WHEN times IS NULL THEN 'unaudited' WHEN times = 1 THEN 'ok'
           ELSE 'reinserted' END AS finding
FROM logged FULL JOIN coins USING (api_id)
