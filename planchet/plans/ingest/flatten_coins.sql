WITH ${documents}
SELECT path, api_id, doc ->> '$.url' AS url, title, category, doc ->> '$.issuer.code' AS issuer_code, min_year,
       max_year,
       doc ->> '$.value.text' AS value_text, value_numeric, doc ->> '$.value.currency.name' AS currency_name,
       weight, size, thickness, doc ->> '$.shape' AS shape, doc ->> '$.composition.text' AS composition,
       doc ->> '$.technique.text' AS technique, doc ->> '$.orientation' AS orientation, demonetized,
       doc ->> '$.obverse.picture' AS obverse_picture, doc ->> '$.reverse.picture' AS reverse_picture,
       doc ->> '$.comments' AS comments, tags, content AS raw_json
FROM loadable
