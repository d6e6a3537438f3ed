SELECT api_id, title, name AS issuer_name
FROM coins JOIN issuers ON issuers.id = issuer_id
WHERE lower(strip_accents(api_code)) = 'orvanth'
