SELECT c.id, api_id, CASE WHEN i.id IS NULL THEN issuer_id END AS issuer_id, i.id IS NOT NULL AS detached
FROM coins c LEFT JOIN issuers i ON i.id = c.issuer_id AND lower(strip_accents(i.api_code)) = 'orvanth'
