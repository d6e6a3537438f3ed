-- The ids that file names give.
landed AS (
    SELECT regexp_extract(path, '(^|/)type_(\d{1,18})(\.[^/]*)?\.json$', 2)::BIGINT AS api_id, path
    FROM type_files
    WHERE regexp_matches(path, '(^|/)type_\d{1,18}(\.[^/]*)?\.json$')
)
