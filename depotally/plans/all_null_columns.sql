-- Non-NULL values per column, table and business date; passed when any.
SELECT 'deposit_daily' AS table_name, cob_dt, 'cif' AS column_name, COUNT(cif) AS non_null, COUNT(cif) > 0 AS passed FROM deposit_daily GROUP BY cob_dt
UNION ALL
SELECT 'deposit_daily' AS table_name, cob_dt, 'cid' AS column_name, COUNT(cid) AS non_null, COUNT(cid) > 0 AS passed FROM deposit_daily GROUP BY cob_dt
UNION ALL
SELECT 'deposit_daily' AS table_name, cob_dt, 'status' AS column_name, COUNT(status) AS non_null, COUNT(status) > 0 AS passed FROM deposit_daily GROUP BY cob_dt
UNION ALL
SELECT 'deposit_daily' AS table_name, cob_dt, 'balance' AS column_name, COUNT(balance) AS non_null, COUNT(balance) > 0 AS passed FROM deposit_daily GROUP BY cob_dt
UNION ALL
SELECT 'deposit_daily' AS table_name, cob_dt, 'type' AS column_name, COUNT(type) AS non_null, COUNT(type) > 0 AS passed FROM deposit_daily GROUP BY cob_dt
UNION ALL
SELECT 'deposit_daily' AS table_name, cob_dt, 'close_date' AS column_name, COUNT(close_date) AS non_null, COUNT(close_date) > 0 AS passed FROM deposit_daily GROUP BY cob_dt
UNION ALL
SELECT 'deposit_daily' AS table_name, cob_dt, 'interest_rate' AS column_name, COUNT(interest_rate) AS non_null, COUNT(interest_rate) > 0 AS passed FROM deposit_daily GROUP BY cob_dt
UNION ALL
SELECT 'dda_transfers' AS table_name, cob_dt, 'cif' AS column_name, COUNT(cif) AS non_null, COUNT(cif) > 0 AS passed FROM dda_transfers GROUP BY cob_dt
UNION ALL
SELECT 'dda_transfers' AS table_name, cob_dt, 'cid' AS column_name, COUNT(cid) AS non_null, COUNT(cid) > 0 AS passed FROM dda_transfers GROUP BY cob_dt
UNION ALL
SELECT 'dda_transfers' AS table_name, cob_dt, 'from_cid' AS column_name, COUNT(from_cid) AS non_null, COUNT(from_cid) > 0 AS passed FROM dda_transfers GROUP BY cob_dt
UNION ALL
SELECT 'dda_transfers' AS table_name, cob_dt, 'to_cid' AS column_name, COUNT(to_cid) AS non_null, COUNT(to_cid) > 0 AS passed FROM dda_transfers GROUP BY cob_dt
UNION ALL
SELECT 'dda_transfers' AS table_name, cob_dt, 'amount' AS column_name, COUNT(amount) AS non_null, COUNT(amount) > 0 AS passed FROM dda_transfers GROUP BY cob_dt
UNION ALL
SELECT 'dda_transfers' AS table_name, cob_dt, 'event_ts' AS column_name, COUNT(event_ts) AS non_null, COUNT(event_ts) > 0 AS passed FROM dda_transfers GROUP BY cob_dt
UNION ALL
SELECT 'cif_daily' AS table_name, cob_dt, 'cif' AS column_name, COUNT(cif) AS non_null, COUNT(cif) > 0 AS passed FROM cif_daily GROUP BY cob_dt
UNION ALL
SELECT 'cif_daily' AS table_name, cob_dt, 'cid' AS column_name, COUNT(cid) AS non_null, COUNT(cid) > 0 AS passed FROM cif_daily GROUP BY cob_dt
UNION ALL
SELECT 'cif_daily' AS table_name, cob_dt, 'name' AS column_name, COUNT(name) AS non_null, COUNT(name) > 0 AS passed FROM cif_daily GROUP BY cob_dt
UNION ALL
SELECT 'cif_daily' AS table_name, cob_dt, 'age' AS column_name, COUNT(age) AS non_null, COUNT(age) > 0 AS passed FROM cif_daily GROUP BY cob_dt
UNION ALL
SELECT 'cif_daily' AS table_name, cob_dt, 'sex' AS column_name, COUNT(sex) AS non_null, COUNT(sex) > 0 AS passed FROM cif_daily GROUP BY cob_dt
UNION ALL
SELECT 'cif_daily' AS table_name, cob_dt, 'priority' AS column_name, COUNT(priority) AS non_null, COUNT(priority) > 0 AS passed FROM cif_daily GROUP BY cob_dt
UNION ALL
SELECT 'crm_customer_daily' AS table_name, cob_dt, 'cif' AS column_name, COUNT(cif) AS non_null, COUNT(cif) > 0 AS passed FROM crm_customer_daily GROUP BY cob_dt
UNION ALL
SELECT 'crm_customer_daily' AS table_name, cob_dt, 'cid' AS column_name, COUNT(cid) AS non_null, COUNT(cid) > 0 AS passed FROM crm_customer_daily GROUP BY cob_dt
UNION ALL
SELECT 'crm_customer_daily' AS table_name, cob_dt, 'name' AS column_name, COUNT(name) AS non_null, COUNT(name) > 0 AS passed FROM crm_customer_daily GROUP BY cob_dt
UNION ALL
SELECT 'crm_customer_daily' AS table_name, cob_dt, 'rm_id' AS column_name, COUNT(rm_id) AS non_null, COUNT(rm_id) > 0 AS passed FROM crm_customer_daily GROUP BY cob_dt
UNION ALL
SELECT 'crm_customer_daily' AS table_name, cob_dt, 'rm_name' AS column_name, COUNT(rm_name) AS non_null, COUNT(rm_name) > 0 AS passed FROM crm_customer_daily GROUP BY cob_dt
UNION ALL
SELECT 'crm_customer_daily' AS table_name, cob_dt, 'rm_branch_id' AS column_name, COUNT(rm_branch_id) AS non_null, COUNT(rm_branch_id) > 0 AS passed FROM crm_customer_daily GROUP BY cob_dt
UNION ALL
SELECT 'crm_customer_daily' AS table_name, cob_dt, 'product_id' AS column_name, COUNT(product_id) AS non_null, COUNT(product_id) > 0 AS passed FROM crm_customer_daily GROUP BY cob_dt
UNION ALL
SELECT 'product_daily' AS table_name, cob_dt, 'product_id' AS column_name, COUNT(product_id) AS non_null, COUNT(product_id) > 0 AS passed FROM product_daily GROUP BY cob_dt
UNION ALL
SELECT 'product_daily' AS table_name, cob_dt, 'product_name' AS column_name, COUNT(product_name) AS non_null, COUNT(product_name) > 0 AS passed FROM product_daily GROUP BY cob_dt
UNION ALL
SELECT 'product_daily' AS table_name, cob_dt, 'status' AS column_name, COUNT(status) AS non_null, COUNT(status) > 0 AS passed FROM product_daily GROUP BY cob_dt
UNION ALL
SELECT 'branch_daily' AS table_name, cob_dt, 'branch_id' AS column_name, COUNT(branch_id) AS non_null, COUNT(branch_id) > 0 AS passed FROM branch_daily GROUP BY cob_dt
UNION ALL
SELECT 'branch_daily' AS table_name, cob_dt, 'branch_name' AS column_name, COUNT(branch_name) AS non_null, COUNT(branch_name) > 0 AS passed FROM branch_daily GROUP BY cob_dt
UNION ALL
SELECT 'branch_daily' AS table_name, cob_dt, 'address' AS column_name, COUNT(address) AS non_null, COUNT(address) > 0 AS passed FROM branch_daily GROUP BY cob_dt
