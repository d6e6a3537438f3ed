WITH ${documents},
dated AS (
    SELECT path, doc ->> '$.demonetization.demonetization_date' AS raw_date,
           regexp_extract(raw_date, '^\s*(\d{4}-\d\d-\d\d)', 1) AS prefix
    FROM parsed_file
)
SELECT path, raw_date, CASE WHEN prefix >= '0001' THEN TRY_CAST(prefix AS DATE) END AS demonetization_date,
       TRY_CAST(regexp_extract(raw_date, '-?\d{1,4}') AS SMALLINT) AS demonetization_year
FROM dated
WHERE raw_date IS NOT NULL
