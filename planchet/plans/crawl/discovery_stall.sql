WITH ${discovery}
SELECT run_id, call_seq, streak,
       streak > 40 AND count(*) FILTER (streak > 40) OVER (PARTITION BY run_id ORDER BY call_seq) = 1 AS stop_here
FROM streaks
