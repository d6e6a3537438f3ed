WITH ${responses},
sampled AS (SELECT DISTINCT run_id, api_id FROM listed WHERE kind = 'page'),
${top_up}
SELECT * FROM pool
