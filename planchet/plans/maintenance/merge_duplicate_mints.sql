WITH fate AS (
    SELECT id AS mint_id,
           min(id) OVER (PARTITION BY lower(strip_accents(name)), CASE WHEN api_mint_id IS NOT NULL THEN id END)
               AS survivor
    FROM mints
)
SELECT id, api_mint_id, name, count(DISTINCT mint_id) AS merged_rows, count(DISTINCT coin_id) AS link_count
FROM mints JOIN fate ON survivor = id LEFT JOIN coin_mints USING (mint_id)
GROUP BY ALL
