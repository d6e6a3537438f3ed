WITH ${documents},
support AS (SELECT api_id, unnest(mentions, recursive := true) FROM last_document)
SELECT DISTINCT c.api_id, mint_id, m.name AS mint_name
FROM coins c JOIN coin_mints ON coin_id = c.id JOIN mints m ON m.id = mint_id
WHERE c.api_id IN (SELECT api_id FROM loadable) AND NOT EXISTS (
    FROM support s
    WHERE s.api_id = c.api_id AND (
        lower(strip_accents(s.key)) = lower(strip_accents(m.api_mint_id))
        OR (s.key IS NULL AND lower(strip_accents(s.name)) = lower(strip_accents(m.name)))
    )
)
