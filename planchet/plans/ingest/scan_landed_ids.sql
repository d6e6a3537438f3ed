WITH ${landed}
SELECT api_id, count(*) AS file_count FROM landed GROUP BY api_id
