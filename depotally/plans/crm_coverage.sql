-- Accounts only in the core snapshot or only in the CRM snapshot, per date.
WITH a AS (SELECT DISTINCT cif, cid, cob_dt FROM cif_daily),
     b AS (SELECT DISTINCT cif, cid, cob_dt FROM crm_customer_daily)
SELECT COALESCE(a.cob_dt, b.cob_dt) AS cob_dt,
       COUNT(*) FILTER (WHERE b.cid IS NULL) AS core_only,
       COUNT(*) FILTER (WHERE a.cid IS NULL) AS crm_only
FROM a FULL OUTER JOIN b ON a.cif = b.cif AND a.cid = b.cid AND a.cob_dt = b.cob_dt
GROUP BY ALL
