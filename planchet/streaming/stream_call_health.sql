WITH ${responses}
SELECT date_trunc('hour', called_at) AS hour_start, kind, count(*) AS calls, count(answer) AS successful,
       count(*) FILTER (status = 200 AND answer IS NULL) AS bad_body, count(*) FILTER (status = 429) AS rate_limited,
       count(*) FILTER (status // 100 = 5) AS server_errors, count(*) - count(status) AS network_errors,
       count(*) FILTER (status NOT IN (200, 429) AND status // 100 <> 5) AS other_errors
FROM recorded
WHERE called_at IS NOT NULL
GROUP BY 1, 2
