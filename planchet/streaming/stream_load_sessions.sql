WITH moment AS (
    SELECT action_time, action_time > lag(action_time) OVER (ORDER BY action_time) + INTERVAL 30 MINUTES AS after_pause
    FROM (SELECT DISTINCT action_time FROM coin_audit WHERE action_time IS NOT NULL)
)
SELECT min(action_time) AS first_time, max(action_time) AS last_time, count(*) AS audit_rows,
       count(DISTINCT coin_api_id) AS coin_count
FROM coin_audit
JOIN (
    SELECT action_time, count(*) FILTER (after_pause) OVER (ORDER BY action_time) AS pauses FROM moment
) USING (action_time)
GROUP BY pauses
