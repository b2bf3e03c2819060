-- Day-over-day balance change of each position that has rows on a date and the calendar day before.
WITH daily AS (
  SELECT cif, cid, type, close_date, cob_dt, SUM(balance) AS balance
  FROM deposit_daily GROUP BY cif, cid, type, close_date, cob_dt
)
SELECT t.cif, t.cid, t.type, t.close_date, t.cob_dt,
       CAST(p.balance AS DECIMAL(28,2)) AS balance_prev, CAST(t.balance AS DECIMAL(28,2)) AS balance,
       CAST(t.balance - p.balance AS DECIMAL(29,2)) AS change
FROM daily AS t
JOIN daily AS p ON p.cif = t.cif AND p.cid = t.cid AND p.type IS NOT DISTINCT FROM t.type
               AND p.close_date = t.close_date AND p.cob_dt = t.cob_dt - 1
