WITH ${responses},
credit AS (
    SELECT arg_min(strategy, call_seq) AS strategy, api_id NOT IN (SELECT api_id FROM coins) AS uncatalogued
    FROM listed WHERE kind = 'page' AND strategy IS NOT NULL GROUP BY run_id, api_id
)
SELECT strategy, count(*) AS requests, count(answer) FILTER (kind = 'page') AS good_pages,
       (SELECT count(*) FROM credit c WHERE c.strategy = r.strategy) AS new_ids,
       (SELECT count(*) FROM credit c WHERE c.strategy = r.strategy AND uncatalogued) AS uncatalogued_ids,
       (SELECT count(*) FROM credit c WHERE c.strategy = r.strategy AND uncatalogued) / count(*) AS yield_per_request
FROM recorded r
WHERE kind IN ('probe', 'page') AND strategy IS NOT NULL
GROUP BY strategy
