SELECT api_id, title, min(api_id) OVER alike AS keeper_api_id, count(*) OVER alike AS group_size
FROM coins
WHERE issuer_id IS NOT NULL AND min_year IS NOT NULL AND title <> ''
WINDOW alike AS (PARTITION BY issuer_id, min_year, size, lower(strip_accents(title)))
QUALIFY group_size > 1
