WITH gaps AS (
    SELECT issuer_id, min_year IS NULL OR max_year IS NULL AS years, value_numeric IS NULL AS worth,
           weight IS NULL AS grams,
           concat(obverse_picture, reverse_picture) = '' AS picture,
           id NOT IN (SELECT coin_id FROM coin_mints JOIN mints ON mints.id = mint_id) AS mint
    FROM coins
)
SELECT id AS issuer_id, name AS issuer_name, count(gaps.issuer_id) AS coin_count, count(*) FILTER (years) AS no_years,
       count(*) FILTER (worth) AS no_value, count(*) FILTER (grams) AS no_weight,
       count(*) FILTER (picture) AS no_picture,
       count(*) FILTER (mint) AS no_mint, avg((NOT (years OR worth OR grams OR picture OR mint))::INT) AS complete_share
FROM issuers LEFT JOIN gaps ON gaps.issuer_id = id
GROUP BY id, name
