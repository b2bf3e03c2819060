-- Table-dates logged as successful more than once.
SELECT table_name, cob_dt, COUNT(*) FILTER (WHERE status IN ('S', 's')) AS successes, COUNT(*) AS attempts
FROM load_log
GROUP BY table_name, cob_dt
HAVING COUNT(*) FILTER (WHERE status IN ('S', 's')) >= 2
