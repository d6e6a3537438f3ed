WITH mint AS (
    SELECT lower(strip_accents(api_mint_id)) AS folded, api_mint_id, id
    FROM (
        SELECT api_mint_id, id, NULL AS entry_id FROM mints
        UNION ALL
        SELECT api_mint_id, NULL, entry_id FROM mint_entries WHERE name IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY folded ORDER BY id NULLS LAST, entry_id) = 1
),
pair AS (
    SELECT DISTINCT api_id, lower(strip_accents(unnest(api_mint_ids))) AS folded
    FROM coin_entries WHERE api_id IS NOT NULL
)
SELECT api_id, api_mint_id, l.coin_id IS NULL AS added
FROM pair
JOIN mint m USING (folded)
LEFT JOIN (SELECT api_id, min(id) AS id FROM coins GROUP BY api_id) c USING (api_id)
LEFT JOIN coin_mints l ON l.coin_id = c.id AND l.mint_id = m.id
