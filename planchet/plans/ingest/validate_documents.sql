WITH ${documents}
SELECT path, api_id, verdict FROM judged
