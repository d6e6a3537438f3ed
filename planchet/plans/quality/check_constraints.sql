WITH text_cell AS (
    SELECT 'issuers' AS table_name, id, unnest(['api_code', 'name', 'wikidata_id']) AS column_name,
           unnest([api_code, name, wikidata_id]) AS cell, unnest([100, 200, 64]) AS width
    FROM issuers
    UNION ALL SELECT 'mints', id, unnest(['api_mint_id', 'name']), unnest([api_mint_id, name]), unnest([64, 255])
    FROM mints
    UNION ALL
    SELECT 'coins', id,
           unnest(['url', 'title', 'category', 'value_text', 'currency_name', 'shape', 'composition', 'technique',
                   'orientation', 'obverse_picture', 'reverse_picture']),
           unnest([url, title, category, value_text, currency_name, shape, composition, technique,
                   orientation, obverse_picture, reverse_picture]),
           unnest([512, 512, 100, 255, 200, 80, 255, 255, 50, 512, 512])
    FROM coins
    UNION ALL SELECT 'related_types', id, 'note', note, 255 FROM related_types
    UNION ALL SELECT 'coin_audit', id, 'action', action, 20 FROM coin_audit
),
unique_cell AS (
    SELECT 'issuers' AS table_name, id, 'api_code' AS column_name, api_code AS cell FROM issuers
    UNION ALL SELECT 'mints', id, 'api_mint_id', api_mint_id FROM mints
    UNION ALL SELECT 'coins', id, 'api_id', api_id::VARCHAR FROM coins
),
source_id AS (
    SELECT 'coins' AS table_name, id, 'api_id' AS column_name, api_id AS cell FROM coins
    UNION ALL SELECT 'related_types', id, 'related_api_id', related_api_id FROM related_types
)
SELECT table_name, id::VARCHAR AS row_key, column_name, 'too_long' AS rule FROM text_cell WHERE length(cell) > width
UNION ALL
SELECT table_name, id::VARCHAR, column_name, 'missing'
FROM text_cell WHERE cell IS NULL AND column_name IN ('api_code', 'name')
UNION ALL
SELECT table_name, id::VARCHAR, column_name, 'duplicate' FROM unique_cell
QUALIFY count(cell) OVER (PARTITION BY table_name, lower(strip_accents(cell))) > 1
UNION ALL
SELECT table_name, id::VARCHAR, column_name, CASE WHEN cell IS NULL THEN 'missing' ELSE 'out_of_range' END
FROM source_id WHERE TRY_CAST(cell AS UINTEGER) IS NULL
UNION ALL
SELECT 'coins', c.id::VARCHAR, 'issuer_id', 'dangling'
FROM coins c ANTI JOIN issuers i ON i.id = issuer_id WHERE issuer_id IS NOT NULL
UNION ALL
SELECT 'coin_mints', coin_id || ':' || mint_id, 'coin_id', 'dangling' FROM coin_mints ANTI JOIN coins ON id = coin_id
UNION ALL
SELECT 'coin_mints', coin_id || ':' || mint_id, 'mint_id', 'dangling' FROM coin_mints ANTI JOIN mints ON id = mint_id
UNION ALL
SELECT 'related_types', r.id::VARCHAR, 'coin_id', 'dangling' FROM related_types r ANTI JOIN coins c ON c.id = coin_id
