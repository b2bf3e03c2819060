-- Term deposit rows and balances per date by days left to maturity.
SELECT cob_dt,
       CASE WHEN close_date - cob_dt <= 0 THEN 'matured' WHEN close_date - cob_dt <= 30 THEN '1-30'
            WHEN close_date - cob_dt <= 90 THEN '31-90' WHEN close_date - cob_dt <= 180 THEN '91-180'
            WHEN close_date - cob_dt <= 365 THEN '181-365' ELSE '>365' END AS bucket,
       COUNT(*) AS deposit_rows, CAST(SUM(balance) AS DECIMAL(38,2)) AS balance
FROM deposit_daily
WHERE TRY_CAST(type AS INTEGER) IS NOT NULL
GROUP BY ALL
