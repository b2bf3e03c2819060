-- Month-, quarter- and year-to-date sums and averages of the deposit fact per
-- position; position-dates with several detail rows are set aside.  A missing
-- day or NULL adds 0; averages divide by the calendar days elapsed in the period.
WITH details AS (
{{deposit_details}}
), counted AS (
  SELECT *, COUNT(*) OVER (PARTITION BY cif, cid, type, close_date, cob_dt) AS detail_rows
  FROM details
), kept AS (
  SELECT cif, cid, type, close_date, dly_casa, dly_funs_transfer,
         CAST(dly_casa + dly_short_term_deposit + dly_long_term_deposit AS DECIMAL(38,2)) AS dly_all_deposit,
         dly_interest_rate, dly_profits, nbr_remain_day, es_profits, cob_dt,
         CAST(date_trunc('month', cob_dt) AS DATE) AS month_start,
         CAST(date_trunc('quarter', cob_dt) AS DATE) AS quarter_start,
         CAST(date_trunc('year', cob_dt) AS DATE) AS year_start
  FROM counted
  WHERE detail_rows = 1
)
SELECT cif, cid, type, close_date,
       dly_casa,
       CAST(SUM(COALESCE(dly_casa, 0)) OVER (PARTITION BY cif, cid, type, close_date, month_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) AS DOUBLE) / (cob_dt - month_start + 1) AS mtd_casa_avg,
       CAST(SUM(COALESCE(dly_casa, 0)) OVER (PARTITION BY cif, cid, type, close_date, quarter_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) AS DOUBLE) / (cob_dt - quarter_start + 1) AS qtd_casa_avg,
       CAST(SUM(COALESCE(dly_casa, 0)) OVER (PARTITION BY cif, cid, type, close_date, year_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) AS DOUBLE) / (cob_dt - year_start + 1) AS ytd_casa_avg,
       dly_funs_transfer,
       CAST(SUM(COALESCE(dly_funs_transfer, 0)) OVER (PARTITION BY cif, cid, type, close_date, month_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS mtd_funs_transfer,
       CAST(SUM(COALESCE(dly_funs_transfer, 0)) OVER (PARTITION BY cif, cid, type, close_date, quarter_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS qtd_funs_transfer,
       CAST(SUM(COALESCE(dly_funs_transfer, 0)) OVER (PARTITION BY cif, cid, type, close_date, year_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS ytd_funs_transfer,
       dly_all_deposit,
       CAST(SUM(COALESCE(dly_all_deposit, 0)) OVER (PARTITION BY cif, cid, type, close_date, month_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS mtd_all_deposit,
       CAST(SUM(COALESCE(dly_all_deposit, 0)) OVER (PARTITION BY cif, cid, type, close_date, quarter_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS qtd_all_deposit,
       CAST(SUM(COALESCE(dly_all_deposit, 0)) OVER (PARTITION BY cif, cid, type, close_date, year_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS ytd_all_deposit,
       dly_interest_rate,
       CAST(SUM(COALESCE(dly_interest_rate, 0)) OVER (PARTITION BY cif, cid, type, close_date, month_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) AS DOUBLE) / (cob_dt - month_start + 1) AS mtd_interest_rate_avg,
       CAST(SUM(COALESCE(dly_interest_rate, 0)) OVER (PARTITION BY cif, cid, type, close_date, quarter_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) AS DOUBLE) / (cob_dt - quarter_start + 1) AS qtd_interest_rate_avg,
       CAST(SUM(COALESCE(dly_interest_rate, 0)) OVER (PARTITION BY cif, cid, type, close_date, year_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) AS DOUBLE) / (cob_dt - year_start + 1) AS ytd_interest_rate_avg,
       dly_profits,
       CAST(SUM(COALESCE(dly_profits, 0)) OVER (PARTITION BY cif, cid, type, close_date, month_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,6)) AS mtd_profits,
       CAST(SUM(COALESCE(dly_profits, 0)) OVER (PARTITION BY cif, cid, type, close_date, quarter_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,6)) AS qtd_profits,
       CAST(SUM(COALESCE(dly_profits, 0)) OVER (PARTITION BY cif, cid, type, close_date, year_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,6)) AS ytd_profits,
       nbr_remain_day, es_profits, cob_dt
FROM kept
