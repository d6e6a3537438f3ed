SELECT 'mints' AS table_name, id::VARCHAR AS row_key FROM mints WHERE api_mint_id = '1319'
UNION
SELECT 'coin_mints', coin_id || ':' || mint_id FROM coin_mints JOIN mints ON mint_id = id WHERE api_mint_id = '1319'
