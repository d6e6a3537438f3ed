WITH ${responses}
SELECT run_id, api_id, min(call_seq) AS first_seq, count(*) AS mentions FROM listed WHERE kind = 'page' GROUP BY ALL
