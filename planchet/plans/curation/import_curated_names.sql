WITH stored AS (
    SELECT *, CASE WHEN id = min(id) OVER (PARTITION BY table_name, lower(strip_accents(api_key)))
                   THEN lower(strip_accents(api_key)) END AS folded
    FROM (
        SELECT 'issuers' AS table_name, id, api_code AS api_key, name, wikidata_id FROM issuers
        UNION ALL
        SELECT 'mints', id, api_mint_id, name, NULL FROM mints
    )
),
entered AS (
    SELECT table_name, lower(strip_accents(api_key)) AS folded, first(api_key ORDER BY entry_id) AS spelling,
           last(name ORDER BY entry_id) AS name, first(wikidata_id ORDER BY entry_id) AS wikidata_id
    FROM (
        SELECT 'issuers' AS table_name, entry_id, api_code AS api_key, name, wikidata_id
        FROM issuer_entries WHERE api_code IS NOT NULL
        UNION ALL
        SELECT 'mints', entry_id, api_mint_id, name, NULL FROM mint_entries
    )
    WHERE name IS NOT NULL
    GROUP BY table_name, folded, CASE WHEN api_key IS NULL THEN entry_id END
)
SELECT table_name, id AS stored_id, coalesce(api_key, spelling) AS api_key, coalesce(e.name, s.name) AS name,
       CASE WHEN id IS NULL THEN e.wikidata_id ELSE s.wikidata_id END AS wikidata_id
FROM stored s FULL JOIN entered e USING (table_name, folded)
