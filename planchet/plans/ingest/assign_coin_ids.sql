WITH ${documents},
arrival AS (
    SELECT api_id, stored_id,
           CASE WHEN stored_id IS NULL THEN row_number() OVER (PARTITION BY stored_id ORDER BY path) END AS arrival_no
    FROM (
        SELECT api_id, min(id) AS stored_id, min(path) AS path
        FROM loadable LEFT JOIN coins USING (api_id) GROUP BY api_id
    )
)
SELECT api_id,
       coalesce(stored_id, arrival_no + greatest(
           0, (SELECT max(id) FROM coins), (SELECT max(coin_id) FROM coin_mints),
           (SELECT max(coin_id) FROM related_types)
       )) AS id,
       stored_id, arrival_no
FROM arrival
