-- Deposits per customer priority and date, by the customer version valid on the date.
WITH versions AS (
  SELECT cif, cid, load_dt, CASE WHEN change_type <> 'D' THEN priority END AS priority
  FROM ({{curated_customer}}) AS history
), details AS (
  SELECT * FROM ({{deposit_details}}) AS d WHERE cob_dt >= (SELECT MIN(cob_dt) FROM cif_daily)
)
SELECT d.cob_dt, v.priority, COUNT(DISTINCT (d.cif, d.cid)) AS accounts,
       CAST(SUM(d.dly_casa) AS DECIMAL(38,2)) AS casa,
       CAST(SUM(d.dly_short_term_deposit) AS DECIMAL(38,2)) AS short_term,
       CAST(SUM(d.dly_long_term_deposit) AS DECIMAL(38,2)) AS long_term
FROM details AS d ASOF LEFT JOIN versions AS v
  ON d.cif = v.cif AND d.cid = v.cid AND d.cob_dt >= v.load_dt
GROUP BY d.cob_dt, v.priority
