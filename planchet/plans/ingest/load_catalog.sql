WITH ${loader},
coin AS (
    SELECT d.api_id, CASE WHEN d.api_id IN (SELECT api_id FROM coins) THEN 'updated' ELSE 'inserted' END AS outcome,
           title,
           i.api_code AS issuer_code, i.name AS issuer_name, min_year, max_year, weight, tags
    FROM last_document d LEFT JOIN merged_issuer i ON i.folded = lower(strip_accents(d.issuer_code))
    UNION ALL
    SELECT api_id, 'kept', title, i.api_code, i.name, min_year, max_year, weight, tags
    FROM coins LEFT JOIN merged_issuer i ON i.stored_id = issuer_id
    WHERE api_id NOT IN (SELECT api_id FROM loadable)
)
SELECT *, (SELECT count(*) FROM coin_audit WHERE coin_api_id = api_id) + (outcome = 'inserted')::INT AS audit_rows
FROM coin
