WITH RECURSIVE edge AS (
    SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share
    FROM (
        SELECT DISTINCT s.api_id AS src, d.api_id AS dst
        FROM related_types JOIN coins s ON s.id = coin_id JOIN coins d ON d.api_id = related_api_id
        WHERE s.id <> d.id
    )
),
scored(iteration, api_id, score) AS (
    SELECT 0, api_id, 1 / count(*) OVER () FROM coins
    UNION ALL
    SELECT iteration + 1, api_id, 0.15 / count(*) OVER () + 0.85 * (
        coalesce(received, 0) + sum(CASE WHEN api_id IN (SELECT src FROM edge) THEN 0 ELSE score END) OVER () / count(*)
            OVER ()
    )
    FROM scored
    LEFT JOIN (
        SELECT dst, sum(score * share) AS received FROM scored JOIN edge ON src = api_id GROUP BY dst
    ) ON dst = api_id
    WHERE iteration < 20
)
SELECT api_id, score, (SELECT count(*) FROM edge WHERE dst = api_id) AS in_degree FROM scored WHERE iteration = 20
