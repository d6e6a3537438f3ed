WITH RECURSIVE edge AS (
    SELECT api_id AS src, related_api_id AS dst FROM related_types JOIN coins ON coins.id = coin_id
),
reach(api_id, hops) USING KEY (api_id) AS (
    SELECT api_id, 0 FROM coins
    WHERE issuer_id IN (SELECT id FROM issuers WHERE lower(strip_accents(api_code)) = 'quelmira')
    UNION ALL
    SELECT DISTINCT dst, hops + 1
    FROM reach JOIN edge ON src = api_id WHERE dst NOT IN (SELECT api_id FROM recurring.reach)
)
SELECT api_id, hops, api_id IN (SELECT api_id FROM coins) AS in_catalog FROM reach
