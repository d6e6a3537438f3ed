SELECT api_id,
       title IS DISTINCT FROM (doc ->> '$.title') AS title_edited,
       weight IS DISTINCT FROM round(TRY_CAST(doc ->> '$.weight' AS DECIMAL(38, 20)), 4) AS weight_edited,
       tags IS DISTINCT FROM coalesce(array_to_string(doc ->> '$.tags[*]', ','), '') AS tags_edited,
       demonetized IS DISTINCT FROM coalesce(
           (doc -> '$.demonetization.is_demonetized')::VARCHAR NOT IN ('null', 'false', '0', '0.0', '""'), false
       )::TINYINT AS flag_edited
FROM (SELECT *, TRY_CAST(raw_json AS JSON) AS doc FROM coins)
WHERE (doc ->> '$.id') IS NOT NULL AND (title_edited OR weight_edited OR tags_edited OR flag_edited)
