-- CRM customer snapshot against the core customer snapshot by rows and accounts per date.
WITH s AS (
  SELECT cob_dt, COUNT(*) AS n_rows, COUNT(DISTINCT cid) AS n_keys FROM cif_daily GROUP BY cob_dt
), t AS (
  SELECT cob_dt, COUNT(*) AS n_rows, COUNT(DISTINCT cid) AS n_keys FROM crm_customer_daily GROUP BY cob_dt
), j AS (
  SELECT COALESCE(s.cob_dt, t.cob_dt) AS cob_dt,
         CAST(COALESCE(s.n_rows, 0) AS BIGINT) AS source_rows, CAST(COALESCE(t.n_rows, 0) AS BIGINT) AS target_rows,
         CAST(COALESCE(s.n_keys, 0) AS BIGINT) AS source_keys, CAST(COALESCE(t.n_keys, 0) AS BIGINT) AS target_keys
  FROM s FULL OUTER JOIN t ON s.cob_dt = t.cob_dt
)
SELECT *, CASE WHEN source_rows <> target_rows THEN 'row_mismatch'
               WHEN source_keys <> target_keys THEN 'key_mismatch' ELSE 'ok' END AS status
FROM j
