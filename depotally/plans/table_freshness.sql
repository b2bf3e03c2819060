-- Latest successful business date of each table and its lag behind the newest date in the log.
SELECT table_name,
       MAX(CASE WHEN status IN ('S', 's') THEN cob_dt END) AS last_success_dt,
       CAST((SELECT MAX(cob_dt) FROM load_log) - MAX(CASE WHEN status IN ('S', 's') THEN cob_dt END) AS INTEGER) AS lag_days
FROM load_log
GROUP BY table_name
