SELECT issuer_id, any_value(name) AS issuer_name, count(*) AS coin_count, avg(weight) AS avg_weight,
       count(*) FILTER (demonetized = 1) AS demonetized_count
FROM coins JOIN issuers ON issuers.id = issuer_id
GROUP BY issuer_id
ORDER BY coin_count DESC, issuer_id
LIMIT 50
