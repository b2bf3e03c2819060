-- Per table and log date, the distinct upstreams without a success row, and readiness.
WITH tables AS (
  SELECT table_name_before AS table_name FROM table_edges
  UNION SELECT table_name_after FROM table_edges
  UNION SELECT table_name FROM load_log
), dates AS (
  SELECT DISTINCT cob_dt FROM load_log
), ok AS (
  SELECT DISTINCT table_name, cob_dt FROM load_log WHERE status IN ('S', 's')
), edges AS (
  SELECT DISTINCT table_name_before, table_name_after FROM table_edges
), counted AS (
  SELECT t.table_name, d.cob_dt,
         CAST((SELECT COUNT(*) FROM edges AS e
               WHERE e.table_name_after = t.table_name
                 AND NOT EXISTS (SELECT 1 FROM ok WHERE ok.table_name = e.table_name_before
                                                    AND ok.cob_dt = d.cob_dt)) AS BIGINT) AS missing
  FROM tables AS t CROSS JOIN dates AS d
)
SELECT table_name, cob_dt, missing, missing = 0 AS ready FROM counted
