WITH ranked AS (
    SELECT dense_rank() OVER (ORDER BY icu_sort_key(lower(strip_accents(name)), 'en')) AS name_rank, id AS mint_id,
           name AS mint_name
    FROM mints
)
SELECT name_rank, mint_id, mint_name, api_id, title
FROM ranked LEFT JOIN coin_mints USING (mint_id) LEFT JOIN coins ON coins.id = coin_id
