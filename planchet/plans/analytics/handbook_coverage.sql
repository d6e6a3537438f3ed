WITH cited AS (
    SELECT id, issuer_id, min_year, max_year,
           unnest(json_extract(TRY_CAST(raw_json AS JSON), '$.references[*]')) AS citation
    FROM coins
)
SELECT citation ->> '$.handbook' AS handbook, count(*) AS citations, count(DISTINCT id) AS coin_count,
       count(DISTINCT issuer_id) AS issuer_count,
       count(DISTINCT citation ->> '$.number') FILTER (json_type(citation, '$.number') = 'VARCHAR') AS number_count,
       min(min_year) AS first_year, max(max_year) AS last_year
FROM cited
WHERE json_type(citation, '$.handbook') = 'VARCHAR' AND handbook <> ''
GROUP BY handbook
