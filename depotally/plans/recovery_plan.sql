-- Tables to load again per log date, with the wave to load each in; NULL on or after a cycle.
WITH RECURSIVE edges AS (
  SELECT DISTINCT table_name_before AS src, table_name_after AS dst FROM table_edges
), closure AS (
  SELECT table_name AS up, downstream_table AS down FROM ({{downstream_closure}}) AS c
), tables AS (
  SELECT src AS table_name FROM edges UNION SELECT dst FROM edges UNION SELECT table_name FROM load_log
), pairs AS (
  SELECT t.table_name, d.cob_dt, EXISTS (
    SELECT 1 FROM load_log AS l
    WHERE l.table_name = t.table_name AND l.cob_dt = d.cob_dt AND l.status IN ('S', 's')) AS loaded
  FROM tables AS t CROSS JOIN (SELECT DISTINCT cob_dt FROM load_log) AS d
), planned AS (
  SELECT cob_dt, table_name FROM pairs WHERE NOT loaded
  UNION
  SELECT p.cob_dt, c.down FROM pairs AS p JOIN closure AS c ON c.up = p.table_name WHERE NOT p.loaded
), cyclic AS (
  SELECT up AS table_name FROM closure WHERE up = down
), stuck AS (
  SELECT p.cob_dt, p.table_name FROM planned AS p JOIN cyclic USING (table_name)
  UNION
  SELECT p.cob_dt, c.down FROM planned AS p JOIN cyclic USING (table_name) JOIN closure AS c ON c.up = p.table_name
), needs AS (
  SELECT p.cob_dt, e.src, e.dst FROM planned AS p JOIN edges AS e ON e.src = p.table_name
), walk(cob_dt, table_name, wave) AS (
  SELECT cob_dt, table_name, 1 FROM planned AS p
  WHERE NOT EXISTS (SELECT 1 FROM needs AS n WHERE n.cob_dt = p.cob_dt AND n.dst = p.table_name)
  UNION
  SELECT n.cob_dt, n.dst, w.wave + 1
  FROM walk AS w JOIN needs AS n ON n.cob_dt = w.cob_dt AND n.src = w.table_name
  WHERE NOT EXISTS (SELECT 1 FROM stuck AS s WHERE s.cob_dt = n.cob_dt AND s.table_name = n.dst)
)
SELECT p.cob_dt, p.table_name, pairs.loaded, CAST(MAX(w.wave) AS INTEGER) AS wave
FROM planned AS p JOIN pairs USING (cob_dt, table_name) LEFT JOIN walk AS w USING (cob_dt, table_name)
GROUP BY p.cob_dt, p.table_name, pairs.loaded
