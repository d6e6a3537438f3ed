spelling AS (
    SELECT coin_id, min(m.name) AS name
    FROM coin_mints JOIN mints m ON m.id = mint_id
    GROUP BY coin_id, lower(strip_accents(m.name))
),
overview AS (
    SELECT c.id AS coin_pk, api_id, title, min_year, max_year, i.name AS issuer_name,
           (SELECT string_agg(s.name, '; ' ORDER BY s.name) FROM spelling s WHERE s.coin_id = c.id) AS mints,
           value_text, value_numeric
    FROM coins c LEFT JOIN issuers i ON i.id = c.issuer_id
)
