WITH archived AS (
    SELECT api_id, tags, try(CASE WHEN list_distinct(json_type(raw_json, '$.tags[*]')) = ['VARCHAR']
                                  THEN raw_json ->> '$.tags[*]' END) AS whole,
           array_to_string(whole, ',') || ',' AS head
    FROM coins
),
listed AS (
    SELECT api_id, CASE WHEN starts_with(tags || ',', head) THEN whole || string_split(tags[length(head) + 1:], ',')
                        ELSE string_split(tags, ',') END AS pieces
    FROM archived
),
piece AS (
    SELECT api_id, place, trim(text, ' ') AS spelling, lower(strip_accents(spelling)) AS folded
    FROM (SELECT api_id, unnest(pieces) AS text, generate_subscripts(pieces, 1) AS place FROM listed)
    WHERE spelling <> ''
),
named AS (
    SELECT folded, first(spelling ORDER BY coins DESC, spelling) AS tag
    FROM (SELECT folded, spelling, count(DISTINCT api_id) AS coins FROM piece GROUP BY ALL)
    GROUP BY folded
)
SELECT api_id, (row_number() OVER (PARTITION BY api_id ORDER BY place))::INT AS tag_no,
       dense_rank() OVER (ORDER BY tag) AS tag_id, tag, count(*) OVER (PARTITION BY folded) AS coin_count
FROM (SELECT api_id, folded, min(place) AS place FROM piece GROUP BY ALL) JOIN named USING (folded)
