WITH ${overview}
SELECT * FROM overview WHERE lower(strip_accents(issuer_name)) = 'orvanth' ORDER BY coin_pk LIMIT 10
