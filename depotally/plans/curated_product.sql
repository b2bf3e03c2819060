-- History rows of replaying the daily product load over every snapshot date.
WITH snap AS (
  SELECT DISTINCT product_id, product_name, status, cob_dt FROM product_daily
), steps AS (
  SELECT cob_dt AS from_dt, LEAD(cob_dt) OVER (ORDER BY cob_dt) AS to_dt
  FROM (SELECT DISTINCT cob_dt FROM snap) AS d
), prev AS (
  SELECT s.*, st.to_dt AS load_dt FROM snap AS s JOIN steps AS st ON s.cob_dt = st.from_dt
  WHERE st.to_dt IS NOT NULL
), pairs AS (
  SELECT n.product_id AS n_product_id, n.product_name AS n_product_name, n.status AS n_status, n.cob_dt AS n_cob_dt,
         o.product_id AS o_product_id, o.product_name AS o_product_name, o.status AS o_status, o.cob_dt AS o_cob_dt,
         COALESCE(n.cob_dt, o.load_dt) AS load_dt
  FROM snap AS n FULL OUTER JOIN prev AS o ON n.product_id = o.product_id AND n.cob_dt = o.load_dt
)
SELECT n_product_id AS product_id, n_product_name AS product_name, n_status AS status, n_cob_dt AS cob_dt, CASE WHEN o_product_id IS NULL THEN 'I' ELSE 'U' END AS change_type, load_dt
FROM pairs
WHERE n_product_id IS NOT NULL AND (o_product_id IS NULL OR n_product_name IS DISTINCT FROM o_product_name OR n_status IS DISTINCT FROM o_status)
UNION ALL
SELECT o_product_id AS product_id, o_product_name AS product_name, o_status AS status, o_cob_dt AS cob_dt, 'D' AS change_type, load_dt
FROM pairs
WHERE n_product_id IS NULL
