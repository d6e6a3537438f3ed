SELECT 'related_types' AS table_name, id::VARCHAR AS row_key FROM related_types
