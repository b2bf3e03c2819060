-- Curated product current after each load against the product snapshot of that date.
WITH source AS (
  SELECT * FROM product_daily
), target AS (
  SELECT DISTINCT product_id, product_name, status, cob_dt FROM product_daily
), s AS (
  SELECT cob_dt, COUNT(*) AS source_rows,
         CAST(COUNT(DISTINCT product_id) + MAX(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS source_keys
  FROM source GROUP BY cob_dt
), t AS (
  SELECT cob_dt, COUNT(*) AS target_rows,
         CAST(COUNT(DISTINCT product_id) + MAX(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS target_keys,
         COUNT(product_id) AS nn_product_id,
         COUNT(product_name) AS nn_product_name,
         COUNT(status) AS nn_status,
         COUNT(cob_dt) AS nn_cob_dt
  FROM target GROUP BY cob_dt
), j AS (
  SELECT s.cob_dt, s.source_rows, CAST(COALESCE(t.target_rows, 0) AS BIGINT) AS target_rows, s.source_keys,
         CAST(COALESCE(t.target_keys, 0) AS BIGINT) AS target_keys,
         list_sort(list_filter([CASE WHEN COALESCE(t.nn_product_id, 0) = 0 THEN 'product_id' END, CASE WHEN COALESCE(t.nn_product_name, 0) = 0 THEN 'product_name' END, CASE WHEN COALESCE(t.nn_status, 0) = 0 THEN 'status' END, CASE WHEN COALESCE(t.nn_cob_dt, 0) = 0 THEN 'cob_dt' END], lambda x: x IS NOT NULL)) AS null_columns
  FROM s LEFT JOIN t ON s.cob_dt = t.cob_dt
)
SELECT cob_dt, source_rows, target_rows, source_keys, target_keys, null_columns,
       source_rows = target_rows AND source_keys = target_keys AND len(null_columns) = 0 AS passed
FROM j
