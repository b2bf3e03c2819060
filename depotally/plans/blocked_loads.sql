-- Per log date, tables with a direct or indirect upstream lacking a success row on that date.
WITH closure AS (
  SELECT table_name AS up, downstream_table AS table_name FROM ({{downstream_closure}}) AS c
), dates AS (
  SELECT DISTINCT cob_dt FROM load_log
), ok AS (
  SELECT DISTINCT table_name, cob_dt FROM load_log WHERE status IN ('S', 's')
), counted AS (
  SELECT c.table_name, d.cob_dt,
         COUNT(*) FILTER (WHERE ok.table_name IS NULL) AS unloaded
  FROM closure AS c CROSS JOIN dates AS d
  LEFT JOIN ok ON ok.table_name = c.up AND ok.cob_dt = d.cob_dt
  GROUP BY c.table_name, d.cob_dt
)
SELECT table_name, cob_dt, CAST(unloaded AS BIGINT) AS unloaded FROM counted WHERE unloaded > 0
