-- Bank-wide daily totals of the deposit fact.
SELECT cob_dt, COUNT(*) AS detail_rows,
       CAST(SUM(dly_casa) AS DECIMAL(38,2)) AS casa,
       CAST(SUM(dly_short_term_deposit) AS DECIMAL(38,2)) AS short_term,
       CAST(SUM(dly_long_term_deposit) AS DECIMAL(38,2)) AS long_term,
       CAST(SUM(dly_profits) AS DECIMAL(38,6)) AS profits
FROM ({{deposit_details}}) AS details
GROUP BY cob_dt
