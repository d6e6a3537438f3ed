WITH ${documents},
${landed}
SELECT api_id, count(*) AS file_count, max(path) AS last_path, api_id IN (SELECT api_id FROM coins) AS in_catalog
FROM landed
WHERE api_id NOT IN (SELECT api_id FROM loadable)
GROUP BY api_id
