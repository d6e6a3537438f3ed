WITH ${overview}
SELECT * FROM overview ORDER BY coin_pk LIMIT 50
