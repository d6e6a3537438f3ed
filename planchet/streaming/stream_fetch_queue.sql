WITH ${responses},
${landed},
done AS (
    SELECT api_id FROM landed
    UNION
    SELECT TRY_CAST(value AS BIGINT) FROM successful WHERE kind = 'detail' AND regexp_full_match(value, '\d{1,18}')
)
SELECT api_id, count(DISTINCT (run_id, call_seq)) AS listings, min(called_at) AS first_listed_at
FROM listed ANTI JOIN done USING (api_id)
GROUP BY api_id
