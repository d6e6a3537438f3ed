WITH RECURSIVE edge AS (
    SELECT DISTINCT unnest([api_id, related_api_id]) AS one, unnest([related_api_id, api_id]) AS other
    FROM related_types JOIN coins ON coins.id = coin_id
),
reach(api_id, origin) AS (
    SELECT api_id, api_id FROM (SELECT api_id FROM coins UNION SELECT one FROM edge)
    WHERE api_id NOT IN (SELECT one FROM edge WHERE other < one)
    UNION
    SELECT other, origin FROM reach JOIN edge ON one = api_id WHERE other > origin
)
SELECT api_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size,
       api_id IN (SELECT api_id FROM coins) AS in_catalog
FROM reach
GROUP BY api_id
