SELECT id, api_id, max_year, CASE WHEN max_year <= 1900 THEN 1 ELSE c.demonetized END::TINYINT AS demonetized,
       coalesce(max_year <= 1900, false) AND c.demonetized IS DISTINCT FROM 1 AS changed
FROM coins c
