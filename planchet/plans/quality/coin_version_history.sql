WITH ${documents},
compared AS (
    SELECT api_id, path, title, min_year, max_year, weight,
           row_number() OVER history = 1
               OR (title, min_year, max_year, weight) IS DISTINCT FROM lag((title, min_year, max_year, weight))
                   OVER history AS is_new
    FROM loadable
    WINDOW history AS (PARTITION BY api_id ORDER BY path)
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY api_id ORDER BY path)::INT AS version_no FROM compared
)
SELECT api_id, version_no, min(path) AS from_path,
       lead(min(path)) OVER (PARTITION BY api_id ORDER BY version_no) AS to_path,
       title, min_year, max_year, weight, count(*) AS document_count
FROM numbered
GROUP BY api_id, version_no, title, min_year, max_year, weight
