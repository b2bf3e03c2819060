-- What changed total deposits from one month's last business date to the next one's, by customers' balances.
WITH closings AS (
  SELECT CAST(date_trunc('month', cob_dt) AS DATE) AS month, MAX(cob_dt) AS closing_dt FROM deposit_daily GROUP BY 1
), steps AS (
  SELECT month, closing_dt, LAG(closing_dt) OVER (ORDER BY month) AS opening_dt FROM closings
), balances AS (
  SELECT cif, cob_dt, SUM(COALESCE(dly_casa, 0) + COALESCE(dly_short_term_deposit, 0) + COALESCE(dly_long_term_deposit, 0)) AS balance
  FROM ({{deposit_details}}) AS details
  WHERE cob_dt IN (SELECT closing_dt FROM closings)
  GROUP BY cif, cob_dt
), openings AS (
  SELECT s.month, b.cif, b.balance FROM steps s JOIN balances b ON b.cob_dt = s.opening_dt
), ends AS (
  SELECT s.month, b.cif, b.balance FROM steps s JOIN balances b ON b.cob_dt = s.closing_dt WHERE s.opening_dt IS NOT NULL
), pairs AS (
  SELECT month, cif, o.balance AS earlier, e.balance AS later FROM openings o FULL JOIN ends e USING (month, cif)
)
SELECT month, CAST(COALESCE(SUM(earlier), 0) AS DECIMAL(38,2)) AS opening,
       COUNT(*) FILTER (earlier IS NULL) AS gained,
       CAST(COALESCE(SUM(later) FILTER (earlier IS NULL), 0) AS DECIMAL(38,2)) AS gained_balance,
       COUNT(*) FILTER (later IS NULL) AS lost,
       CAST(COALESCE(SUM(earlier) FILTER (later IS NULL), 0) AS DECIMAL(38,2)) AS lost_balance,
       CAST(COALESCE(SUM(later - earlier) FILTER (later > earlier), 0) AS DECIMAL(38,2)) AS increases,
       CAST(COALESCE(SUM(earlier - later) FILTER (later < earlier), 0) AS DECIMAL(38,2)) AS decreases,
       CAST(COALESCE(SUM(later), 0) AS DECIMAL(38,2)) AS closing
FROM pairs GROUP BY month
