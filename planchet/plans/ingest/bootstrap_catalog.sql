WITH ${documents},
issuer AS (
    SELECT lower(strip_accents(issuer_code)) AS folded, arg_min(issuer_code, path) AS api_code,
           arg_max(issuer_name, path) AS name
    FROM loadable WHERE has_issuer GROUP BY 1
)
SELECT api_code, name AS issuer_name, count(api_id) AS coin_count, avg(weight) AS avg_weight,
       count(*) FILTER (demonetized = 1) AS demonetized_count
FROM issuer LEFT JOIN last_document ON folded = lower(strip_accents(issuer_code))
GROUP BY api_code, name
