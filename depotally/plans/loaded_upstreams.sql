-- Per target table and date, the upstream tables with a success row on that date.
SELECT DISTINCT e.table_name_after, l.cob_dt, e.table_name_before
FROM table_edges AS e
JOIN load_log AS l ON l.table_name = e.table_name_before AND l.status IN ('S', 's')
