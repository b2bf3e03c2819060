-- Accounts and demand / term balances of each relationship manager per date.
WITH book AS (
  SELECT DISTINCT rm_id, rm_name, cif, cid, cob_dt FROM crm_customer_daily
)
SELECT b.rm_id, MAX(b.rm_name) AS rm_name, b.cob_dt, COUNT(DISTINCT (b.cif, b.cid)) AS accounts,
       CAST(COALESCE(SUM(CASE WHEN d.type = 'DDL' THEN d.balance END), 0) AS DECIMAL(38,2)) AS casa,
       CAST(COALESCE(SUM(CASE WHEN TRY_CAST(d.type AS INTEGER) IS NOT NULL THEN d.balance END), 0) AS DECIMAL(38,2)) AS term
FROM book AS b LEFT JOIN deposit_daily AS d ON d.cif = b.cif AND d.cid = b.cid AND d.cob_dt = b.cob_dt
GROUP BY b.rm_id, b.cob_dt
