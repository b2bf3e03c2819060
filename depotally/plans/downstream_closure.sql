-- Every (table, downstream table) pair joined by a path of edges, with the shortest path length.
WITH RECURSIVE edges AS (
  SELECT DISTINCT table_name_before AS src, table_name_after AS dst FROM table_edges
), n_tables AS (
  SELECT COUNT(*) AS n FROM (SELECT src FROM edges UNION SELECT dst FROM edges) AS t
), paths(src, dst, hops) AS (
  SELECT src, dst, 1 FROM edges
  UNION
  SELECT p.src, e.dst, p.hops + 1
  FROM paths AS p JOIN edges AS e ON e.src = p.dst
  WHERE p.hops < (SELECT n FROM n_tables)
)
SELECT src AS table_name, dst AS downstream_table, CAST(MIN(hops) AS INTEGER) AS hops
FROM paths
GROUP BY src, dst
