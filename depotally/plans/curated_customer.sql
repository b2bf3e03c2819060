-- History rows of replaying the daily customer load over every snapshot date.
WITH snap AS (
  SELECT DISTINCT cif, cid, name, age, sex, priority, cob_dt FROM cif_daily
), steps AS (
  SELECT cob_dt AS from_dt, LEAD(cob_dt) OVER (ORDER BY cob_dt) AS to_dt
  FROM (SELECT DISTINCT cob_dt FROM snap) AS d
), prev AS (
  SELECT s.*, st.to_dt AS load_dt FROM snap AS s JOIN steps AS st ON s.cob_dt = st.from_dt
  WHERE st.to_dt IS NOT NULL
), pairs AS (
  SELECT n.cif AS n_cif, n.cid AS n_cid, n.name AS n_name, n.age AS n_age, n.sex AS n_sex, n.priority AS n_priority, n.cob_dt AS n_cob_dt,
         o.cif AS o_cif, o.cid AS o_cid, o.name AS o_name, o.age AS o_age, o.sex AS o_sex, o.priority AS o_priority, o.cob_dt AS o_cob_dt,
         COALESCE(n.cob_dt, o.load_dt) AS load_dt
  FROM snap AS n FULL OUTER JOIN prev AS o ON n.cif = o.cif AND n.cid = o.cid AND n.cob_dt = o.load_dt
)
SELECT n_cif AS cif, n_cid AS cid, n_name AS name, n_age AS age, n_sex AS sex, n_priority AS priority, n_cob_dt AS cob_dt, CASE WHEN o_cid IS NULL THEN 'I' ELSE 'U' END AS change_type, load_dt
FROM pairs
WHERE n_cid IS NOT NULL AND (o_cid IS NULL OR n_name IS DISTINCT FROM o_name OR n_age IS DISTINCT FROM o_age OR n_sex IS DISTINCT FROM o_sex OR n_priority IS DISTINCT FROM o_priority)
UNION ALL
SELECT o_cif AS cif, o_cid AS cid, o_name AS name, o_age AS age, o_sex AS sex, o_priority AS priority, o_cob_dt AS cob_dt, 'D' AS change_type, load_dt
FROM pairs
WHERE n_cid IS NULL
