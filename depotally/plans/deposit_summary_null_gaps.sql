-- The period-to-date deposit summary in its strict form: a period value is
-- NULL unless the position has a row with a value on every day of the period
-- so far (a NULL net transfer counts as present).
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
       CASE WHEN COUNT(dly_casa) OVER (PARTITION BY cif, cid, type, close_date, month_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) = (cob_dt - month_start + 1)
            THEN CAST(SUM(COALESCE(dly_casa, 0)) OVER (PARTITION BY cif, cid, type, close_date, month_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) AS DOUBLE) / (cob_dt - month_start + 1) END AS mtd_casa_avg,
       CASE WHEN COUNT(dly_casa) OVER (PARTITION BY cif, cid, type, close_date, quarter_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) = (cob_dt - quarter_start + 1)
            THEN CAST(SUM(COALESCE(dly_casa, 0)) OVER (PARTITION BY cif, cid, type, close_date, quarter_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) AS DOUBLE) / (cob_dt - quarter_start + 1) END AS qtd_casa_avg,
       CASE WHEN COUNT(dly_casa) OVER (PARTITION BY cif, cid, type, close_date, year_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) = (cob_dt - year_start + 1)
            THEN CAST(SUM(COALESCE(dly_casa, 0)) OVER (PARTITION BY cif, cid, type, close_date, year_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) AS DOUBLE) / (cob_dt - year_start + 1) END AS ytd_casa_avg,
       dly_funs_transfer,
       CASE WHEN COUNT(*) OVER (PARTITION BY cif, cid, type, close_date, month_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) = (cob_dt - month_start + 1)
            THEN CAST(SUM(COALESCE(dly_funs_transfer, 0)) OVER (PARTITION BY cif, cid, type, close_date, month_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) END AS mtd_funs_transfer,
       CASE WHEN COUNT(*) OVER (PARTITION BY cif, cid, type, close_date, quarter_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) = (cob_dt - quarter_start + 1)
            THEN CAST(SUM(COALESCE(dly_funs_transfer, 0)) OVER (PARTITION BY cif, cid, type, close_date, quarter_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) END AS qtd_funs_transfer,
       CASE WHEN COUNT(*) OVER (PARTITION BY cif, cid, type, close_date, year_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) = (cob_dt - year_start + 1)
            THEN CAST(SUM(COALESCE(dly_funs_transfer, 0)) OVER (PARTITION BY cif, cid, type, close_date, year_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) END AS ytd_funs_transfer,
       dly_all_deposit,
       CASE WHEN COUNT(dly_all_deposit) OVER (PARTITION BY cif, cid, type, close_date, month_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) = (cob_dt - month_start + 1)
            THEN CAST(SUM(COALESCE(dly_all_deposit, 0)) OVER (PARTITION BY cif, cid, type, close_date, month_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) END AS mtd_all_deposit,
       CASE WHEN COUNT(dly_all_deposit) OVER (PARTITION BY cif, cid, type, close_date, quarter_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) = (cob_dt - quarter_start + 1)
            THEN CAST(SUM(COALESCE(dly_all_deposit, 0)) OVER (PARTITION BY cif, cid, type, close_date, quarter_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) END AS qtd_all_deposit,
       CASE WHEN COUNT(dly_all_deposit) OVER (PARTITION BY cif, cid, type, close_date, year_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) = (cob_dt - year_start + 1)
            THEN CAST(SUM(COALESCE(dly_all_deposit, 0)) OVER (PARTITION BY cif, cid, type, close_date, year_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) END AS ytd_all_deposit,
       dly_interest_rate,
       CASE WHEN COUNT(dly_interest_rate) OVER (PARTITION BY cif, cid, type, close_date, month_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) = (cob_dt - month_start + 1)
            THEN CAST(SUM(COALESCE(dly_interest_rate, 0)) OVER (PARTITION BY cif, cid, type, close_date, month_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) AS DOUBLE) / (cob_dt - month_start + 1) END AS mtd_interest_rate_avg,
       CASE WHEN COUNT(dly_interest_rate) OVER (PARTITION BY cif, cid, type, close_date, quarter_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) = (cob_dt - quarter_start + 1)
            THEN CAST(SUM(COALESCE(dly_interest_rate, 0)) OVER (PARTITION BY cif, cid, type, close_date, quarter_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) AS DOUBLE) / (cob_dt - quarter_start + 1) END AS qtd_interest_rate_avg,
       CASE WHEN COUNT(dly_interest_rate) OVER (PARTITION BY cif, cid, type, close_date, year_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) = (cob_dt - year_start + 1)
            THEN CAST(SUM(COALESCE(dly_interest_rate, 0)) OVER (PARTITION BY cif, cid, type, close_date, year_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) AS DOUBLE) / (cob_dt - year_start + 1) END AS ytd_interest_rate_avg,
       dly_profits,
       CASE WHEN COUNT(dly_profits) OVER (PARTITION BY cif, cid, type, close_date, month_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) = (cob_dt - month_start + 1)
            THEN CAST(SUM(COALESCE(dly_profits, 0)) OVER (PARTITION BY cif, cid, type, close_date, month_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,6)) END AS mtd_profits,
       CASE WHEN COUNT(dly_profits) OVER (PARTITION BY cif, cid, type, close_date, quarter_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) = (cob_dt - quarter_start + 1)
            THEN CAST(SUM(COALESCE(dly_profits, 0)) OVER (PARTITION BY cif, cid, type, close_date, quarter_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,6)) END AS qtd_profits,
       CASE WHEN COUNT(dly_profits) OVER (PARTITION BY cif, cid, type, close_date, year_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) = (cob_dt - year_start + 1)
            THEN CAST(SUM(COALESCE(dly_profits, 0)) OVER (PARTITION BY cif, cid, type, close_date, year_start ORDER BY cob_dt ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,6)) END AS ytd_profits,
       nbr_remain_day, es_profits, cob_dt
FROM kept
