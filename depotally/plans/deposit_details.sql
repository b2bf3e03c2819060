-- Daily deposit fact: per position, rate and date, the bucketed balances,
-- profit, days to maturity and the account's net transfer of the day.
WITH positions AS (
  SELECT cif, cid, type, close_date, interest_rate, cob_dt,
         SUM(CASE WHEN type = 'DDL' THEN balance ELSE 0 END) AS dly_casa,
         SUM(CASE WHEN TRY_CAST(type AS INTEGER) <= 12 THEN balance ELSE 0 END) AS dly_short_term_deposit,
         SUM(CASE WHEN TRY_CAST(type AS INTEGER) > 12 THEN balance ELSE 0 END) AS dly_long_term_deposit,
         SUM(balance * interest_rate) AS dly_profits,
         SUM(close_date - cob_dt) AS nbr_remain_day,
         SUM((close_date - cob_dt) * interest_rate) AS es_profits
  FROM deposit_daily
  GROUP BY cif, cid, type, close_date, interest_rate, cob_dt
), flows AS (
  SELECT cif, cid, cob_dt,
         SUM(CASE WHEN from_cid IS NULL THEN amount WHEN to_cid IS NULL THEN -amount ELSE 0 END)
           AS dly_funs_transfer
  FROM dda_transfers
  GROUP BY cif, cid, cob_dt
)
SELECT p.cif, p.cid, p.type, p.close_date,
       CAST(p.dly_casa AS DECIMAL(28,2)) AS dly_casa,
       CAST(f.dly_funs_transfer AS DECIMAL(28,2)) AS dly_funs_transfer,
       CAST(p.dly_short_term_deposit AS DECIMAL(28,2)) AS dly_short_term_deposit,
       CAST(p.dly_long_term_deposit AS DECIMAL(28,2)) AS dly_long_term_deposit,
       CAST(p.interest_rate AS DECIMAL(9,4)) AS dly_interest_rate,
       CAST(p.dly_profits AS DECIMAL(38,6)) AS dly_profits,
       CAST(p.nbr_remain_day AS BIGINT) AS nbr_remain_day,
       CAST(p.es_profits AS DECIMAL(38,4)) AS es_profits,
       p.cob_dt
FROM positions p
LEFT JOIN flows f ON p.cif = f.cif AND p.cid = f.cid AND p.cob_dt = f.cob_dt
