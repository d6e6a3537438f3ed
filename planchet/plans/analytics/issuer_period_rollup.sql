WITH linked AS (
    SELECT issuer_id, i.name AS issuer_name, (floor(min_year / 50) * 50)::INT AS period_start, weight, demonetized,
           mint_id,
           row_number() OVER (PARTITION BY c.id) = 1 AS counts
    FROM coins c JOIN issuers i ON i.id = issuer_id LEFT JOIN coin_mints ON coin_id = c.id
    WHERE min_year IS NOT NULL
)
SELECT ['issuer_period', 'issuer', 'period', 'total'][grouping(issuer_id, period_start) + 1] AS grain,
       issuer_id, issuer_name, period_start, count(*) FILTER (counts) AS coin_count,
       avg(weight) FILTER (counts) AS avg_weight,
       count(*) FILTER (counts AND demonetized = 1) AS demonetized_count, count(DISTINCT mint_id) AS mint_count
FROM linked
GROUP BY CUBE ((issuer_id, issuer_name), period_start)
