SELECT id, related_api_id,
       (
           SELECT first(c.max_year::INT - c.min_year ORDER BY c.id) FROM coins c WHERE c.api_id = related_api_id
       ) AS year_span
FROM related_types
