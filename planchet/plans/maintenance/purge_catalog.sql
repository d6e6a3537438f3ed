WITH mint AS (SELECT id FROM mints WHERE api_mint_id = '1319'),
coin AS (SELECT id FROM coins WHERE starts_with(lower(strip_accents(title)), 'test'))
SELECT 'mints' AS table_name, id::VARCHAR AS row_key, 'mint' AS cause FROM mint
UNION ALL
SELECT 'coins', id::VARCHAR, 'coin' FROM coin
UNION ALL
SELECT 'coin_mints', coin_id || ':' || mint_id, CASE WHEN mint_id IN (FROM mint) THEN 'mint' ELSE 'coin' END
FROM coin_mints WHERE mint_id IN (FROM mint) OR coin_id IN (FROM coin)
UNION ALL
SELECT 'related_types', id::VARCHAR, CASE WHEN coin_id IN (FROM coin) THEN 'coin' ELSE 'truncate' END FROM related_types
