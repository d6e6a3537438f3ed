WITH declared AS (
    SELECT table_name, column_name, ordinal_position::INT AS column_no
    FROM information_schema.columns
    WHERE table_name IN ('issuers', 'mints', 'coins', 'coin_mints', 'related_types', 'coin_audit')
),
stored_row AS (
    SELECT 'issuers' AS table_name, to_json(t) AS cells FROM issuers t
    UNION ALL SELECT 'mints', to_json(t) FROM mints t
    UNION ALL SELECT 'coins', to_json(t) FROM coins t
    UNION ALL SELECT 'coin_mints', to_json(t) FROM coin_mints t
    UNION ALL SELECT 'related_types', to_json(t) FROM related_types t
    UNION ALL SELECT 'coin_audit', to_json(t) FROM coin_audit t
)
SELECT table_name, column_name, column_no, count(cells) AS row_count,
       count(cells) - count(cells ->> column_name) AS null_count,
       (max(length(cells ->> column_name)) FILTER (data_type = 'VARCHAR'))::INT AS max_length
FROM declared JOIN information_schema.columns USING (table_name, column_name) LEFT JOIN stored_row USING (table_name)
GROUP BY table_name, column_name, column_no
