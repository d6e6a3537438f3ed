WITH RECURSIVE ${documents},
sighting AS (
    SELECT DISTINCT 'mint:' || id AS mint, 'key:' || lower(strip_accents(key)) AS key,
           'name:' || lower(strip_accents(nullif(name, ''))) AS name
    FROM (
        SELECT id, api_mint_id AS key, name FROM mints
        UNION ALL SELECT NULL, api_mint_id, name FROM mint_entries
        UNION ALL SELECT NULL, unnest(mentions, recursive := true) FROM loadable
    )
),
edge AS (
    SELECT DISTINCT unnest([key, name, mint, mint, key, name]) AS one,
           unnest([name, key, key, name, mint, mint]) AS other FROM sighting
),
reach(mint_id, node) AS (
    SELECT id, 'mint:' || id FROM mints
    UNION
    SELECT mint_id, other FROM reach JOIN edge ON one = node WHERE other IS NOT NULL
)
SELECT mint_id, name, min(TRY_CAST(node[6:] AS BIGINT)) FILTER (node ^@ 'mint:') AS cluster_id,
       count(*) FILTER (node ^@ 'mint:') AS cluster_size, count(*) FILTER (node ^@ 'key:') AS key_count
FROM reach JOIN mints ON id = mint_id
GROUP BY mint_id, name
