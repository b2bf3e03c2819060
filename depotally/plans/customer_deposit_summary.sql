-- Deposit fact rolled up to customers per date; an account's net transfer is taken once.
WITH details AS (
{{deposit_details}}
), per_account AS (
  SELECT cif, cid, cob_dt, COUNT(DISTINCT (type, close_date)) AS positions,
         SUM(dly_casa) AS casa, SUM(dly_short_term_deposit + dly_long_term_deposit) AS term,
         MAX(dly_funs_transfer) AS flow
  FROM details GROUP BY cif, cid, cob_dt
)
SELECT cif, cob_dt, CAST(SUM(positions) AS BIGINT) AS positions, COUNT(*) AS accounts,
       CAST(SUM(casa) AS DECIMAL(38,2)) AS casa, CAST(SUM(term) AS DECIMAL(38,2)) AS term,
       CAST(SUM(COALESCE(flow, 0)) AS DECIMAL(38,2)) AS net_transfer
FROM per_account GROUP BY cif, cob_dt
