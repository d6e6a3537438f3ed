SELECT 'coins' AS table_name, id::VARCHAR AS row_key, 'issuer_id' AS column_name, 'cleared' AS action
FROM coins WHERE issuer_id IS NOT NULL AND issuer_id NOT IN (SELECT id FROM issuers)
UNION ALL
SELECT 'coin_mints', coin_id || ':' || mint_id, 'coin_id', 'removed'
FROM coin_mints WHERE coin_id NOT IN (SELECT id FROM coins)
UNION ALL
SELECT 'coin_mints', coin_id || ':' || mint_id, 'mint_id', 'removed'
FROM coin_mints WHERE mint_id NOT IN (SELECT id FROM mints)
UNION ALL
SELECT 'related_types', id::VARCHAR, 'coin_id', 'removed'
FROM related_types WHERE coin_id NOT IN (SELECT id FROM coins)
