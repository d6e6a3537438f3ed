SELECT 'flag_old' AS statement, 'coins' AS table_name, id::VARCHAR AS row_key, 1::TINYINT AS demonetized, tags
FROM coins WHERE coins.demonetized = 0 AND max_year < 1900
UNION
SELECT 'tag_issuer', 'coins', id::VARCHAR, demonetized, concat_ws(',', nullif(tags, ''), 'Commemorative')
FROM coins WHERE issuer_id IN (SELECT id FROM issuers WHERE lower(strip_accents(api_code)) = 'quelmira')
UNION
SELECT 'empty_related', 'related_types', id::VARCHAR, NULL, NULL FROM related_types
UNION
SELECT 'delete_mint', 'mints', id::VARCHAR, NULL, NULL FROM mints WHERE api_mint_id = '1319'
UNION
SELECT 'delete_mint', 'coin_mints', coin_id || ':' || mint_id, NULL, NULL
FROM coin_mints JOIN mints ON mint_id = id WHERE api_mint_id = '1319'
