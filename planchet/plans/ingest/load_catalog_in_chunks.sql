WITH ${documents},
chunked AS (
    SELECT path, (row_number() OVER (ORDER BY path) - 1) // (100 * (count(*) OVER () // 300 + 1)) + 1 AS commit_no
    FROM loadable
)
SELECT 1 AS attempt, commit_no::INT AS commit_no, count(*) AS documents, min(path) AS first_path, max(path) AS last_path
FROM chunked GROUP BY ALL
