WITH ${documents}
SELECT (floor(min_year / 50) * 50)::INT AS decade_group, count(*) AS cnt, avg(weight) AS avg_wt
FROM last_document
WHERE min_year IS NOT NULL
GROUP BY 1
