WITH edit AS (
    SELECT *, new_api_id IS NOT NULL AND new_api_id NOT IN (SELECT api_id FROM coins)
              AND edit_id = min(edit_id) OVER (PARTITION BY new_api_id) AS succeeds
    FROM (SELECT DISTINCT * FROM coin_edits WHERE op = 'add_variant')
),
coin AS (
    SELECT api_id, title, NULL AS born FROM coins
    UNION ALL
    SELECT new_api_id, title, edit_id FROM edit WHERE succeeds
),
marked AS (
    SELECT api_id, born, title || repeat(' [TX]', (
        SELECT count(*) FROM edit e WHERE succeeds AND e.api_id = c.api_id AND (born IS NULL OR born < edit_id)
    )) AS title
    FROM coin c
)
SELECT edit_id, CASE WHEN succeeds THEN 'committed' ELSE 'rolled_back' END AS outcome,
       succeeds AND s.api_id IS NOT NULL AND coalesce(s.born <= edit_id, true) AS linked,
       s.title AS source_title, n.title AS new_title,
       CASE WHEN succeeds THEN 'Inserted coin ' || e.title END AS audit_notes
FROM edit e LEFT JOIN marked s ON s.api_id = e.api_id LEFT JOIN marked n ON n.api_id = e.new_api_id
