-- Direct consumers of every successfully loaded table and date.
SELECT DISTINCT l.table_name, l.cob_dt, e.table_name_after AS downstream_table
FROM load_log AS l
JOIN table_edges AS e ON e.table_name_before = l.table_name
WHERE l.status IN ('S', 's')
