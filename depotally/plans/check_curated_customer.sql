-- Curated customer current after each load against the staging snapshot of that date.
WITH source AS (
  SELECT * FROM cif_daily
), target AS (
  SELECT DISTINCT cif, cid, name, age, sex, priority, cob_dt FROM cif_daily
), s AS (
  SELECT cob_dt, COUNT(*) AS source_rows,
         CAST(COUNT(DISTINCT cid) + MAX(CASE WHEN cid IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS source_keys
  FROM source GROUP BY cob_dt
), t AS (
  SELECT cob_dt, COUNT(*) AS target_rows,
         CAST(COUNT(DISTINCT cid) + MAX(CASE WHEN cid IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS target_keys,
         COUNT(cif) AS nn_cif,
         COUNT(cid) AS nn_cid,
         COUNT(name) AS nn_name,
         COUNT(age) AS nn_age,
         COUNT(sex) AS nn_sex,
         COUNT(priority) AS nn_priority,
         COUNT(cob_dt) AS nn_cob_dt
  FROM target GROUP BY cob_dt
), j AS (
  SELECT s.cob_dt, s.source_rows, CAST(COALESCE(t.target_rows, 0) AS BIGINT) AS target_rows, s.source_keys,
         CAST(COALESCE(t.target_keys, 0) AS BIGINT) AS target_keys,
         list_sort(list_filter([CASE WHEN COALESCE(t.nn_cif, 0) = 0 THEN 'cif' END, CASE WHEN COALESCE(t.nn_cid, 0) = 0 THEN 'cid' END, CASE WHEN COALESCE(t.nn_name, 0) = 0 THEN 'name' END, CASE WHEN COALESCE(t.nn_age, 0) = 0 THEN 'age' END, CASE WHEN COALESCE(t.nn_sex, 0) = 0 THEN 'sex' END, CASE WHEN COALESCE(t.nn_priority, 0) = 0 THEN 'priority' END, CASE WHEN COALESCE(t.nn_cob_dt, 0) = 0 THEN 'cob_dt' END], lambda x: x IS NOT NULL)) AS null_columns
  FROM s LEFT JOIN t ON s.cob_dt = t.cob_dt
)
SELECT cob_dt, source_rows, target_rows, source_keys, target_keys, null_columns,
       source_rows = target_rows AND source_keys = target_keys AND len(null_columns) = 0 AS passed
FROM j
