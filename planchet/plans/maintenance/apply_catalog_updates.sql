WITH correction AS (
    SELECT api_id, last(title ORDER BY edit_id) AS title FROM coin_edits WHERE op = 'retitle' GROUP BY api_id
),
updated AS (
    SELECT c.id, c.api_id, CASE WHEN e.api_id IS NULL THEN c.title ELSE e.title END AS title,
           CASE WHEN demonetized = 0 AND max_year < 1900 THEN 1 ELSE demonetized END::TINYINT AS demonetized,
           CASE WHEN issuer_id IN (SELECT id FROM issuers WHERE lower(strip_accents(api_code)) = 'quelmira')
                THEN coalesce(nullif(tags, '') || ',', '') || 'Commemorative' ELSE tags END AS tags
    FROM coins c LEFT JOIN correction e ON e.api_id = c.api_id
)
SELECT u.*, (u.title, u.demonetized, u.tags) IS DISTINCT FROM (c.title, c.demonetized, c.tags) AS changed
FROM updated u JOIN coins c ON c.id = u.id
