WITH ${overview}
SELECT * FROM overview
