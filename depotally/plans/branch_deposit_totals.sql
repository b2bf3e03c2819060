-- Deposit totals per relationship-manager branch and date, on dates the CRM snapshot covers.
WITH details AS (
  SELECT * FROM ({{deposit_details}}) AS d WHERE cob_dt IN (SELECT cob_dt FROM crm_customer_daily)
), branches AS (
  SELECT DISTINCT cif, cid, cob_dt, rm_branch_id FROM crm_customer_daily
)
SELECT b.rm_branch_id, d.cob_dt, COUNT(DISTINCT (d.cif, d.cid)) AS accounts,
       CAST(SUM(d.dly_casa) AS DECIMAL(38,2)) AS casa,
       CAST(SUM(d.dly_short_term_deposit) AS DECIMAL(38,2)) AS short_term,
       CAST(SUM(d.dly_long_term_deposit) AS DECIMAL(38,2)) AS long_term
FROM details AS d LEFT JOIN branches AS b ON d.cif = b.cif AND d.cid = b.cid AND d.cob_dt = b.cob_dt
GROUP BY b.rm_branch_id, d.cob_dt
