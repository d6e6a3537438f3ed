-- Landed files as documents. "judged" has every type file, "loadable" the sound ones, "last_document" one per coin.
parsed_file AS MATERIALIZED (
    SELECT path, content,
           CASE WHEN json_valid(content) AND regexp_matches(content, '^\s*\{') THEN content::JSON END AS doc
    FROM type_files
    WHERE regexp_matches(path, '(^|/)type_[^/]*\.json$')
),
flattened AS MATERIALIZED (
    SELECT
        *,
        TRY_CAST(doc ->> '$.id' AS UINTEGER)::BIGINT AS api_id,
        doc ->> '$.title' AS title,
        doc ->> '$.category' AS category,
        TRY_CAST(doc ->> '$.min_year' AS SMALLINT) AS min_year,
        TRY_CAST(doc ->> '$.max_year' AS SMALLINT) AS max_year,
        TRY_CAST(round(TRY_CAST(doc ->> '$.weight' AS DECIMAL(38, 20)), 4) AS DECIMAL(10, 4)) AS weight,
        TRY_CAST(round(TRY_CAST(doc ->> '$.size' AS DECIMAL(38, 20)), 2) AS DECIMAL(8, 2)) AS size,
        TRY_CAST(round(TRY_CAST(doc ->> '$.thickness' AS DECIMAL(38, 20)), 2) AS DECIMAL(8, 2)) AS thickness,
        regexp_replace(doc ->> '$.value.numeric_value', '^\s+|\s+$', '', 'g') AS value_written,
        CASE WHEN regexp_full_match(value_written, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND abs(TRY_CAST(value_written AS DECIMAL(38, 20))) <= 99999999.999999
             THEN round(value_written::DECIMAL(38, 20), 6)::DECIMAL(14, 6) END AS value_numeric,
        coalesce((doc -> '$.demonetization.is_demonetized')::VARCHAR NOT IN ('null', 'false', '0', '0.0', '""'),
        false)::TINYINT
            AS demonetized,
        coalesce(array_to_string(doc ->> '$.tags[*]', ','), '') AS tags,
        coalesce((doc ->> '$.issuer.code') <> '' AND (doc ->> '$.issuer.name') <> '', false) AS has_issuer,
        CASE WHEN has_issuer THEN doc ->> '$.issuer.code' END AS issuer_code,
        CASE WHEN has_issuer THEN doc ->> '$.issuer.name' END AS issuer_name,
        CASE WHEN has_issuer THEN doc ->> '$.issuer.wikidata_id' END AS wikidata_id,
        [{'key': mint ->> '$.id', 'name': mint ->> '$.name'} FOR mint IN json_extract(doc, '$.mints[*]')] AS mentions
    FROM parsed_file
),
judged AS MATERIALIZED (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'bad_json'
        WHEN api_id IS NULL THEN 'bad_id'
        WHEN list_contains(json_type(doc, '$.tags[*]'), 'NULL') THEN 'null_tag'
        WHEN len([m FOR m IN mentions IF m.key IS NOT NULL AND m.name IS NULL]) > 0 THEN 'nameless_mint'
        WHEN len([m FOR m IN mentions IF length(m.key) > 64 OR length(m.name) > 255]) > 0
            OR length(issuer_code) > 100 OR length(issuer_name) > 200 OR length(wikidata_id) > 64
            OR length(doc ->> '$.url') > 512 OR length(title) > 512 OR length(category) > 100
            OR length(doc ->> '$.value.text') > 255 OR length(doc ->> '$.value.currency.name') > 200
            OR length(doc ->> '$.shape') > 80 OR length(doc ->> '$.orientation') > 50
            OR length(doc ->> '$.composition.text') > 255 OR length(doc ->> '$.technique.text') > 255
            OR length(doc ->> '$.obverse.picture') > 512 OR length(doc ->> '$.reverse.picture') > 512
            OR (min_year IS NULL AND (doc ->> '$.min_year') IS NOT NULL)
            OR (max_year IS NULL AND (doc ->> '$.max_year') IS NOT NULL)
            OR (weight IS NULL AND (doc ->> '$.weight') IS NOT NULL)
            OR (size IS NULL AND (doc ->> '$.size') IS NOT NULL)
            OR (thickness IS NULL AND (doc ->> '$.thickness') IS NOT NULL) THEN 'oversize'
        ELSE 'ok' END AS verdict
    FROM flattened
),
loadable AS (SELECT * FROM judged WHERE verdict = 'ok'),
last_document AS (SELECT * FROM loadable QUALIFY path = max(path) OVER (PARTITION BY api_id))
