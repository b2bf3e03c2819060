-- Table-dates whose every distinct upstream has a success row on that date.
WITH edges AS (
  SELECT DISTINCT table_name_before, table_name_after FROM table_edges
), ok AS (
  SELECT DISTINCT table_name, cob_dt FROM load_log WHERE status IN ('S', 's')
), loaded AS (
  SELECT e.table_name_after, ok.cob_dt, COUNT(*) AS n
  FROM edges AS e JOIN ok ON ok.table_name = e.table_name_before
  GROUP BY ALL
)
SELECT l.table_name_after AS table_name, l.cob_dt
FROM loaded AS l
JOIN (SELECT table_name_after, COUNT(*) AS n FROM edges GROUP BY ALL) AS r
  ON r.table_name_after = l.table_name_after AND r.n = l.n
