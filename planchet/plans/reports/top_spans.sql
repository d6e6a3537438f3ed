SELECT api_id, title, max_year::INT - min_year AS year_span FROM coins ORDER BY year_span DESC NULLS LAST, id LIMIT 10
