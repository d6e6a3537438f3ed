WITH code AS (
    SELECT lower(strip_accents(api_code)) AS folded, first(api_code ORDER BY is_entry, turn) AS spelling
    FROM (
        SELECT api_code, false AS is_entry, id AS turn FROM issuers
        UNION ALL
        SELECT api_code, true, entry_id FROM issuer_entries WHERE name IS NOT NULL
    )
    GROUP BY 1
),
entered AS (
    SELECT api_id, arg_min(e, entry_id) AS earliest, arg_max(e, entry_id) AS latest
    FROM coin_entries e WHERE api_id IS NOT NULL GROUP BY api_id
)
SELECT api_id, false AS inserted, latest.title, latest.min_year, latest.max_year, category, i.api_code AS issuer_code,
       value_numeric, weight, demonetized, tags,
       try(CASE WHEN json_type(raw_json, '$.source') = 'VARCHAR' THEN raw_json ->> '$.source' END) AS source
FROM entered JOIN coins USING (api_id) LEFT JOIN issuers i ON i.id = issuer_id
UNION ALL
SELECT api_id, true, latest.title, latest.min_year, latest.max_year, earliest.category, spelling,
       earliest.value_numeric, earliest.weight, 0::TINYINT, earliest.tags, earliest.source
FROM entered ANTI JOIN coins USING (api_id) LEFT JOIN code ON folded = lower(strip_accents(earliest.issuer_code))
