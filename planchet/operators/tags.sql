coin_tag AS (
    SELECT DISTINCT id, issuer_id, lower(trim(piece, ' ')) AS tag
    FROM (SELECT id, issuer_id, unnest(string_split(tags, ',')) AS piece FROM coins)
    WHERE trim(piece, ' ') <> ''
)
