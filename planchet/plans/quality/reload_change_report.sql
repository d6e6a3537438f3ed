WITH ${documents},
compared AS (
    SELECT api_id, unnest(['title', 'category', 'min_year', 'max_year', 'weight', 'tags', 'demonetized'])
           AS column_name,
           unnest([c.title, c.category, c.min_year::TEXT, c.max_year::TEXT, c.weight::TEXT, c.tags,
           c.demonetized::TEXT]) AS old_value,
           unnest([d.title, d.category, d.min_year::TEXT, d.max_year::TEXT, d.weight::TEXT, d.tags,
           d.demonetized::TEXT]) AS new_value
    FROM coins c JOIN last_document d USING (api_id)
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
