WITH dummy AS (SELECT id, api_id, title FROM coins WHERE starts_with(lower(strip_accents(title)), 'test'))
SELECT *,
       (SELECT count(*) FROM coin_mints WHERE coin_id = d.id) AS links_removed,
       (SELECT count(*) FROM related_types WHERE coin_id = d.id) AS related_removed,
       (
           SELECT count(*) FROM related_types WHERE related_api_id = d.api_id AND coin_id NOT IN (SELECT id FROM dummy)
       ) AS inbound_left,
       (SELECT count(*) FROM coin_audit WHERE coin_api_id = d.api_id) AS audit_left
FROM dummy d
