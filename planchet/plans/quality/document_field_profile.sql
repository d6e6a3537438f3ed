WITH RECURSIVE ${documents},
walk(path, field_path, node) AS (
    SELECT path, NULL::VARCHAR, doc FROM parsed_file WHERE doc IS NOT NULL
    UNION ALL
    SELECT path, CASE WHEN key IS NULL THEN field_path || '[]' ELSE concat(field_path || '.', key) END, child
    FROM (
        SELECT path, field_path, unnest(json_keys(node)) AS key,
               unnest(json_extract(node, '$.*') || json_extract(node, '$[*]')) AS child
        FROM walk WHERE json_type(node) IN ('OBJECT', 'ARRAY')
    )
)
SELECT field_path,
       CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN json_type(node) = 'VARCHAR'
           THEN 'string'
            ELSE lower(coalesce(json_type(node), 'NULL')) END AS json_type,
       count(*) AS value_count, count(DISTINCT path) AS document_count
FROM walk
WHERE field_path IS NOT NULL
GROUP BY 1, 2
