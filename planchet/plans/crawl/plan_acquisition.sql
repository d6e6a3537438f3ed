WITH ${discovery},
${landed},
stall AS (SELECT run_id, min(call_seq) AS stall_seq FROM streaks WHERE streak = 41 GROUP BY run_id),
sampled AS (
    SELECT run_id, api_id
    FROM first_listing LEFT JOIN stall USING (run_id) WHERE call_seq <= coalesce(stall_seq, call_seq)
),
${top_up},
sizes AS (
    SELECT run_id, count(*) - count(fallback_page) AS sampled_ids, count(*) AS pool_size,
           count(*) FILTER (api_id NOT IN (SELECT api_id FROM landed)) AS pending
    FROM pool GROUP BY run_id
),
run AS (SELECT run_id, count(status) FILTER (kind <> 'detail') AS requests_used FROM recorded GROUP BY run_id)
SELECT run_id, stall_seq, coalesce(sampled_ids, 0) AS sampled_ids, coalesce(pool_size, 0) AS pool_size,
       coalesce(pending, 0) AS pending, requests_used,
       greatest(0, least(coalesce(pending, 0), 1998 - requests_used, 1800)) AS to_fetch
FROM run LEFT JOIN stall USING (run_id) LEFT JOIN sizes USING (run_id)
