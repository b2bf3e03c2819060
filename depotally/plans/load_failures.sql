-- Table-dates attempted but never loaded successfully.
SELECT table_name, cob_dt, COUNT(*) AS attempts, COUNT(*) FILTER (WHERE status = 'F') AS failed
FROM load_log
GROUP BY table_name, cob_dt
HAVING COUNT(*) FILTER (WHERE status IN ('S', 's')) = 0
