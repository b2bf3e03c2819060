-- One ready message per successful load row and distinct direct consumer.
SELECT l.table_name, l.cob_dt, 'message_' || e.table_name_after AS value
FROM load_log AS l
JOIN (SELECT DISTINCT table_name_before, table_name_after FROM table_edges) AS e
  ON e.table_name_before = l.table_name
WHERE l.status IN ('S', 's')
