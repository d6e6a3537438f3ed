SELECT id, api_id, demonetized, concat_ws(',', nullif(tags, ''), 'Commemorative') AS tags
FROM coins WHERE issuer_id IN (SELECT id FROM issuers WHERE lower(strip_accents(api_code)) = 'quelmira')
