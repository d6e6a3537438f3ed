WITH ${loader},
pair AS (
    SELECT api_id, mint_no FROM mention JOIN merged_mint ON folded = lower(strip_accents(key))
    UNION
    SELECT api_id, min(mint_no)
    FROM mention n JOIN merged_mint m ON lower(strip_accents(m.name)) = lower(strip_accents(n.name))
    WHERE key IS NULL
    GROUP BY api_id, n.turn
)
SELECT api_id, stored_id AS stored_mint_id, api_mint_id, name AS mint_name, l.coin_id IS NULL AS added
FROM pair
JOIN merged_mint USING (mint_no)
LEFT JOIN (SELECT api_id, min(id) AS id FROM coins GROUP BY api_id) c USING (api_id)
LEFT JOIN coin_mints l ON l.coin_id = c.id AND l.mint_id = stored_id
