SELECT coin_year::INT AS coin_year, count(*) AS type_count, count(*) FILTER (min_year = coin_year) AS started,
       count(*) FILTER (max_year = coin_year) AS ended, count(DISTINCT issuer_id) AS issuer_count
FROM (
    SELECT issuer_id, min_year, max_year, unnest(generate_series(min_year, max_year)) AS coin_year
    FROM coins WHERE min_year > 0
)
GROUP BY 1
