-- Exact distinct keys of every dated source table per business date; NULL counts as one value.
SELECT 'deposit_daily' AS table_name, cob_dt, CAST(COUNT(DISTINCT cid) + MAX(CASE WHEN cid IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS key_count FROM deposit_daily GROUP BY cob_dt
UNION ALL
SELECT 'dda_transfers' AS table_name, cob_dt, CAST(COUNT(DISTINCT cid) + MAX(CASE WHEN cid IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS key_count FROM dda_transfers GROUP BY cob_dt
UNION ALL
SELECT 'cif_daily' AS table_name, cob_dt, CAST(COUNT(DISTINCT cid) + MAX(CASE WHEN cid IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS key_count FROM cif_daily GROUP BY cob_dt
UNION ALL
SELECT 'crm_customer_daily' AS table_name, cob_dt, CAST(COUNT(DISTINCT cid) + MAX(CASE WHEN cid IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS key_count FROM crm_customer_daily GROUP BY cob_dt
UNION ALL
SELECT 'product_daily' AS table_name, cob_dt, CAST(COUNT(DISTINCT product_id) + MAX(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS key_count FROM product_daily GROUP BY cob_dt
UNION ALL
SELECT 'branch_daily' AS table_name, cob_dt, CAST(COUNT(DISTINCT branch_id) + MAX(CASE WHEN branch_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS key_count FROM branch_daily GROUP BY cob_dt
