WITH link AS (
    SELECT coin_id, mint_id, min_year, count(*) OVER (PARTITION BY mint_id) AS struck
    FROM (SELECT DISTINCT * FROM coin_mints) JOIN coins ON coins.id = coin_id JOIN mints ON mints.id = mint_id
)
SELECT a.mint_id AS mint_a, b.mint_id AS mint_b, count(*) AS shared_coins,
       count(*) / (any_value(a.struck + b.struck) - count(*)) AS overlap, min(a.min_year) AS first_year
FROM link a JOIN link b ON a.coin_id = b.coin_id AND a.mint_id < b.mint_id
GROUP BY 1, 2
