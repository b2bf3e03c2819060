-- Dates strictly inside each daily table's range on which it has no row.
SELECT 'deposit_daily' AS table_name, CAST(d AS DATE) AS missing_dt
FROM (SELECT MIN(cob_dt) AS lo, MAX(cob_dt) AS hi FROM deposit_daily) AS b,
     generate_series(b.lo + 1, b.hi - 1, INTERVAL 1 DAY) AS g(d)
WHERE b.hi > b.lo AND CAST(d AS DATE) NOT IN (SELECT cob_dt FROM deposit_daily)
UNION ALL
SELECT 'dda_transfers' AS table_name, CAST(d AS DATE) AS missing_dt
FROM (SELECT MIN(cob_dt) AS lo, MAX(cob_dt) AS hi FROM dda_transfers) AS b,
     generate_series(b.lo + 1, b.hi - 1, INTERVAL 1 DAY) AS g(d)
WHERE b.hi > b.lo AND CAST(d AS DATE) NOT IN (SELECT cob_dt FROM dda_transfers)
UNION ALL
SELECT 'cif_daily' AS table_name, CAST(d AS DATE) AS missing_dt
FROM (SELECT MIN(cob_dt) AS lo, MAX(cob_dt) AS hi FROM cif_daily) AS b,
     generate_series(b.lo + 1, b.hi - 1, INTERVAL 1 DAY) AS g(d)
WHERE b.hi > b.lo AND CAST(d AS DATE) NOT IN (SELECT cob_dt FROM cif_daily)
UNION ALL
SELECT 'crm_customer_daily' AS table_name, CAST(d AS DATE) AS missing_dt
FROM (SELECT MIN(cob_dt) AS lo, MAX(cob_dt) AS hi FROM crm_customer_daily) AS b,
     generate_series(b.lo + 1, b.hi - 1, INTERVAL 1 DAY) AS g(d)
WHERE b.hi > b.lo AND CAST(d AS DATE) NOT IN (SELECT cob_dt FROM crm_customer_daily)
UNION ALL
SELECT 'product_daily' AS table_name, CAST(d AS DATE) AS missing_dt
FROM (SELECT MIN(cob_dt) AS lo, MAX(cob_dt) AS hi FROM product_daily) AS b,
     generate_series(b.lo + 1, b.hi - 1, INTERVAL 1 DAY) AS g(d)
WHERE b.hi > b.lo AND CAST(d AS DATE) NOT IN (SELECT cob_dt FROM product_daily)
UNION ALL
SELECT 'branch_daily' AS table_name, CAST(d AS DATE) AS missing_dt
FROM (SELECT MIN(cob_dt) AS lo, MAX(cob_dt) AS hi FROM branch_daily) AS b,
     generate_series(b.lo + 1, b.hi - 1, INTERVAL 1 DAY) AS g(d)
WHERE b.hi > b.lo AND CAST(d AS DATE) NOT IN (SELECT cob_dt FROM branch_daily)
