-- Row count of every dated source table per business date.
SELECT 'deposit_daily' AS table_name, cob_dt, COUNT(*) AS row_count FROM deposit_daily GROUP BY cob_dt
UNION ALL
SELECT 'dda_transfers' AS table_name, cob_dt, COUNT(*) AS row_count FROM dda_transfers GROUP BY cob_dt
UNION ALL
SELECT 'cif_daily' AS table_name, cob_dt, COUNT(*) AS row_count FROM cif_daily GROUP BY cob_dt
UNION ALL
SELECT 'crm_customer_daily' AS table_name, cob_dt, COUNT(*) AS row_count FROM crm_customer_daily GROUP BY cob_dt
UNION ALL
SELECT 'product_daily' AS table_name, cob_dt, COUNT(*) AS row_count FROM product_daily GROUP BY cob_dt
UNION ALL
SELECT 'branch_daily' AS table_name, cob_dt, COUNT(*) AS row_count FROM branch_daily GROUP BY cob_dt
