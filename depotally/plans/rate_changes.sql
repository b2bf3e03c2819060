-- Positions whose single interest rate differs from their single rate of the calendar day before.
WITH daily AS (
  SELECT cif, cid, type, close_date, cob_dt, MAX(interest_rate) AS rate
  FROM deposit_daily GROUP BY cif, cid, type, close_date, cob_dt
  HAVING COUNT(DISTINCT interest_rate) = 1 AND COUNT(*) = COUNT(interest_rate)
)
SELECT t.cif, t.cid, t.type, t.close_date, t.cob_dt, p.rate AS old_rate, t.rate AS new_rate
FROM daily AS t
JOIN daily AS p ON p.cif = t.cif AND p.cid = t.cid AND p.type IS NOT DISTINCT FROM t.type
               AND p.close_date = t.close_date AND p.cob_dt = t.cob_dt - 1
WHERE p.rate <> t.rate
