SELECT api_id, row_number() OVER (ORDER BY min_year, icu_sort_key(lower(strip_accents(title)), 'en') NULLS FIRST, id)
       AS row_no,
       title, min_year, max_year
FROM coins
WHERE min_year > 0 AND max_year > 0
