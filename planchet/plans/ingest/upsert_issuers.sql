WITH ${loader}
SELECT api_code,
       coalesce(stored_id, greatest(0, (SELECT max(id) FROM issuers), (SELECT max(issuer_id) FROM coins))
                           + row_number() OVER (PARTITION BY stored_id IS NULL ORDER BY first_path)) AS id,
       name, wikidata_id, stored_id IS NULL AS inserted
FROM merged_issuer
