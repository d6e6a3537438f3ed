-- Issuers and mints after a load. "folded" is a key or name without case and accents.
${documents},
named_issuer AS (
    SELECT lower(strip_accents(issuer_code)) AS folded, min(path) AS first_path,
           first(issuer_code ORDER BY path) AS api_code,
           last(issuer_name ORDER BY path) AS name, last(wikidata_id ORDER BY path) AS wikidata_id
    FROM loadable WHERE has_issuer GROUP BY 1
),
stored_issuer AS (
    SELECT *, CASE WHEN id = min(id) OVER (PARTITION BY lower(strip_accents(api_code)))
                   THEN lower(strip_accents(api_code)) END AS folded
    FROM issuers
),
merged_issuer AS (
    SELECT s.id AS stored_id, folded, first_path, coalesce(s.api_code, n.api_code) AS api_code,
           coalesce(n.name, s.name) AS name,
           CASE WHEN n.name IS NULL THEN s.wikidata_id ELSE n.wikidata_id END AS wikidata_id
    FROM stored_issuer s FULL JOIN named_issuer n USING (folded)
),
mention AS (
    SELECT api_id, mint.key, mint.name, row_number() OVER (ORDER BY path, place) AS turn
    FROM (SELECT api_id, path, unnest(mentions) AS mint, generate_subscripts(mentions, 1) AS place FROM loadable)
    WHERE mint.key IS NOT NULL OR mint.name <> ''
),
stored_mint AS (
    SELECT *, CASE WHEN id = min(id) OVER (PARTITION BY lower(strip_accents(api_mint_id)))
                   THEN lower(strip_accents(api_mint_id)) END AS folded
    FROM mints
),
mint_by_key AS (
    SELECT s.id AS stored_id, folded, coalesce(s.api_mint_id, n.key) AS api_mint_id, coalesce(n.name, s.name) AS name,
           n.turn
    FROM stored_mint s FULL JOIN (
        SELECT lower(strip_accents(key)) AS folded, arg_min(key, turn) AS key, arg_max(name, turn) AS name,
               min(turn) AS turn
        FROM mention WHERE key IS NOT NULL GROUP BY 1
    ) n USING (folded)
),
merged_mint AS (
    SELECT *, row_number() OVER (ORDER BY stored_id NULLS LAST, api_mint_id IS NULL, turn) AS mint_no
    FROM (
        SELECT * FROM mint_by_key
        UNION ALL
        SELECT NULL, NULL, NULL, arg_min(name, turn), min(turn)
        FROM mention
        WHERE key IS NULL AND lower(strip_accents(name)) NOT IN (SELECT lower(strip_accents(name)) FROM mint_by_key)
        GROUP BY lower(strip_accents(name))
    )
)
