-- Position-dates whose deposit rows carry more than one interest rate; NULL counts as a rate.
SELECT cif, cid, type, close_date, cob_dt,
       CAST(COUNT(DISTINCT interest_rate) + MAX(CASE WHEN interest_rate IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS rates,
       COUNT(*) AS deposit_rows
FROM deposit_daily
GROUP BY cif, cid, type, close_date, cob_dt
HAVING COUNT(DISTINCT interest_rate) + MAX(CASE WHEN interest_rate IS NULL THEN 1 ELSE 0 END) > 1
