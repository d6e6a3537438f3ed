WITH ${responses},
marked AS (
    SELECT *, lag((kind, strategy, value, page)) OVER run IS NOT DISTINCT FROM (kind, strategy, value, page)
              AND lag(coalesce(status, 429) = 429 OR status >= 500) OVER run AS is_retry
    FROM recorded
    WINDOW run AS (PARTITION BY run_id ORDER BY call_seq)
),
attempt AS (SELECT *, count(*) FILTER (NOT is_retry) OVER (PARTITION BY run_id ORDER BY call_seq) AS series FROM marked),
request AS (
    SELECT kind, count(*) AS attempts, last(answer IS NOT NULL ORDER BY call_seq) AS ok,
           last(status ORDER BY call_seq) AS status
    FROM attempt GROUP BY run_id, kind, strategy, value, page, series
)
SELECT kind, attempts, count(*) AS requests, count(*) FILTER (ok) AS succeeded,
       count(*) FILTER (coalesce(status, 429) = 429 OR status >= 500) AS given_up
FROM request
GROUP BY kind, attempts
