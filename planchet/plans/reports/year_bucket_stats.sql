SELECT (min_year::INT - (min_year % 50 + 50) % 50)::INT AS decade_group, count(*) AS cnt, avg(weight) AS avg_wt
FROM coins
WHERE min_year IS NOT NULL
GROUP BY 1
