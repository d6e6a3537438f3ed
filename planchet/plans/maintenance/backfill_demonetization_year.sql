WITH archived AS (
    SELECT id, api_id, try(raw_json -> '$.demonetization.demonetization_date') AS written
    FROM coins WHERE demonetization_year IS NULL
)
SELECT id, api_id, written ->> '$' AS raw_date,
       TRY_CAST(regexp_extract(raw_date, '-?\d{1,4}') AS SMALLINT) AS demonetization_year
FROM archived
WHERE json_type(written) = 'VARCHAR' AND demonetization_year IS NOT NULL
