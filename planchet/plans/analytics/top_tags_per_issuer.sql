WITH ${tags},
used AS (SELECT issuer_id, tag, count(*) AS coin_count FROM coin_tag GROUP BY ALL)
SELECT issuer_id, row_number() OVER (PARTITION BY issuer_id ORDER BY coin_count DESC, tag)::INT AS tag_rank,
       name AS issuer_name, tag, coin_count,
       coin_count / (SELECT count(*) FROM coins c WHERE c.issuer_id = used.issuer_id) AS coin_share
FROM used JOIN issuers ON id = issuer_id
QUALIFY tag_rank <= 5
