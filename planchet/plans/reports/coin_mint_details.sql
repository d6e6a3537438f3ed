SELECT api_id, title, (SELECT name FROM issuers WHERE issuers.id = issuer_id) AS issuer,
       (SELECT name FROM mints WHERE mints.id = mint_id) AS mint_name
FROM coins LEFT JOIN coin_mints ON coin_id = coins.id
