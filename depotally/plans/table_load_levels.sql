-- Longest path from a table without upstream to each table; NULL on or after a cycle.
WITH RECURSIVE edges AS (
  SELECT DISTINCT table_name_before AS src, table_name_after AS dst FROM table_edges
), tables AS (
  SELECT src AS table_name FROM edges UNION SELECT dst FROM edges
), closure AS (
  SELECT table_name, downstream_table FROM ({{downstream_closure}}) AS c
), affected AS (
  SELECT table_name FROM closure WHERE table_name = downstream_table
  UNION
  SELECT c.downstream_table FROM closure AS c
  WHERE c.table_name IN (SELECT table_name FROM closure WHERE table_name = downstream_table)
), clean_edges AS (
  SELECT * FROM edges
  WHERE src NOT IN (SELECT table_name FROM affected) AND dst NOT IN (SELECT table_name FROM affected)
), walk(table_name, len) AS (
  SELECT table_name, 0 FROM tables
  WHERE table_name NOT IN (SELECT table_name FROM affected)
    AND table_name NOT IN (SELECT dst FROM edges)
  UNION
  SELECT e.dst, w.len + 1 FROM walk AS w JOIN clean_edges AS e ON e.src = w.table_name
)
SELECT t.table_name, CAST(MAX(w.len) AS INTEGER) AS level
FROM tables AS t LEFT JOIN walk AS w ON w.table_name = t.table_name
GROUP BY t.table_name
