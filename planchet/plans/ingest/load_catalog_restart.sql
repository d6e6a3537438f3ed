WITH ${documents},
numbered AS (
    SELECT api_id, path, title,
           CASE WHEN row_number() OVER (ORDER BY path) <= count(*) OVER () // 200 * 100 THEN 1 ELSE 2 END AS attempt
    FROM loadable
),
loaded AS (
    SELECT api_id, min(attempt) AS first_attempt, max(attempt) AS last_attempt,
           last(title ORDER BY path) FILTER (attempt = 1) AS early_title, last(title ORDER BY path) AS title
    FROM numbered GROUP BY api_id
)
SELECT api_id, first_attempt, last_attempt,
       CASE WHEN first_attempt = 1 THEN early_title ELSE c.title END AS title_at_stop,
       l.title, (c.id IS NULL)::BIGINT AS new_audit_rows
FROM loaded l LEFT JOIN coins c USING (api_id)
