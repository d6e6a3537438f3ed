WITH ${responses},
${landed}
SELECT api_id, count(DISTINCT run_id) AS run_count FROM listed ANTI JOIN landed USING (api_id) GROUP BY api_id
