-- Deposit summary against the deposit detail fact per date.
WITH source AS (
  {{deposit_details}}
), target AS (
  {{deposit_summary}}
), s AS (
  SELECT cob_dt, COUNT(*) AS source_rows,
         CAST(COUNT(DISTINCT cid) + MAX(CASE WHEN cid IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS source_keys
  FROM source GROUP BY cob_dt
), t AS (
  SELECT cob_dt, COUNT(*) AS target_rows,
         CAST(COUNT(DISTINCT cid) + MAX(CASE WHEN cid IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS target_keys,
         COUNT(cif) AS nn_cif,
         COUNT(cid) AS nn_cid,
         COUNT(type) AS nn_type,
         COUNT(close_date) AS nn_close_date,
         COUNT(dly_casa) AS nn_dly_casa,
         COUNT(mtd_casa_avg) AS nn_mtd_casa_avg,
         COUNT(qtd_casa_avg) AS nn_qtd_casa_avg,
         COUNT(ytd_casa_avg) AS nn_ytd_casa_avg,
         COUNT(dly_funs_transfer) AS nn_dly_funs_transfer,
         COUNT(mtd_funs_transfer) AS nn_mtd_funs_transfer,
         COUNT(qtd_funs_transfer) AS nn_qtd_funs_transfer,
         COUNT(ytd_funs_transfer) AS nn_ytd_funs_transfer,
         COUNT(dly_all_deposit) AS nn_dly_all_deposit,
         COUNT(mtd_all_deposit) AS nn_mtd_all_deposit,
         COUNT(qtd_all_deposit) AS nn_qtd_all_deposit,
         COUNT(ytd_all_deposit) AS nn_ytd_all_deposit,
         COUNT(dly_interest_rate) AS nn_dly_interest_rate,
         COUNT(mtd_interest_rate_avg) AS nn_mtd_interest_rate_avg,
         COUNT(qtd_interest_rate_avg) AS nn_qtd_interest_rate_avg,
         COUNT(ytd_interest_rate_avg) AS nn_ytd_interest_rate_avg,
         COUNT(dly_profits) AS nn_dly_profits,
         COUNT(mtd_profits) AS nn_mtd_profits,
         COUNT(qtd_profits) AS nn_qtd_profits,
         COUNT(ytd_profits) AS nn_ytd_profits,
         COUNT(nbr_remain_day) AS nn_nbr_remain_day,
         COUNT(es_profits) AS nn_es_profits,
         COUNT(cob_dt) AS nn_cob_dt
  FROM target GROUP BY cob_dt
), j AS (
  SELECT s.cob_dt, s.source_rows, CAST(COALESCE(t.target_rows, 0) AS BIGINT) AS target_rows, s.source_keys,
         CAST(COALESCE(t.target_keys, 0) AS BIGINT) AS target_keys,
         list_sort(list_filter([CASE WHEN COALESCE(t.nn_cif, 0) = 0 THEN 'cif' END, CASE WHEN COALESCE(t.nn_cid, 0) = 0 THEN 'cid' END, CASE WHEN COALESCE(t.nn_type, 0) = 0 THEN 'type' END, CASE WHEN COALESCE(t.nn_close_date, 0) = 0 THEN 'close_date' END, CASE WHEN COALESCE(t.nn_dly_casa, 0) = 0 THEN 'dly_casa' END, CASE WHEN COALESCE(t.nn_mtd_casa_avg, 0) = 0 THEN 'mtd_casa_avg' END, CASE WHEN COALESCE(t.nn_qtd_casa_avg, 0) = 0 THEN 'qtd_casa_avg' END, CASE WHEN COALESCE(t.nn_ytd_casa_avg, 0) = 0 THEN 'ytd_casa_avg' END, CASE WHEN COALESCE(t.nn_dly_funs_transfer, 0) = 0 THEN 'dly_funs_transfer' END, CASE WHEN COALESCE(t.nn_mtd_funs_transfer, 0) = 0 THEN 'mtd_funs_transfer' END, CASE WHEN COALESCE(t.nn_qtd_funs_transfer, 0) = 0 THEN 'qtd_funs_transfer' END, CASE WHEN COALESCE(t.nn_ytd_funs_transfer, 0) = 0 THEN 'ytd_funs_transfer' END, CASE WHEN COALESCE(t.nn_dly_all_deposit, 0) = 0 THEN 'dly_all_deposit' END, CASE WHEN COALESCE(t.nn_mtd_all_deposit, 0) = 0 THEN 'mtd_all_deposit' END, CASE WHEN COALESCE(t.nn_qtd_all_deposit, 0) = 0 THEN 'qtd_all_deposit' END, CASE WHEN COALESCE(t.nn_ytd_all_deposit, 0) = 0 THEN 'ytd_all_deposit' END, CASE WHEN COALESCE(t.nn_dly_interest_rate, 0) = 0 THEN 'dly_interest_rate' END, CASE WHEN COALESCE(t.nn_mtd_interest_rate_avg, 0) = 0 THEN 'mtd_interest_rate_avg' END, CASE WHEN COALESCE(t.nn_qtd_interest_rate_avg, 0) = 0 THEN 'qtd_interest_rate_avg' END, CASE WHEN COALESCE(t.nn_ytd_interest_rate_avg, 0) = 0 THEN 'ytd_interest_rate_avg' END, CASE WHEN COALESCE(t.nn_dly_profits, 0) = 0 THEN 'dly_profits' END, CASE WHEN COALESCE(t.nn_mtd_profits, 0) = 0 THEN 'mtd_profits' END, CASE WHEN COALESCE(t.nn_qtd_profits, 0) = 0 THEN 'qtd_profits' END, CASE WHEN COALESCE(t.nn_ytd_profits, 0) = 0 THEN 'ytd_profits' END, CASE WHEN COALESCE(t.nn_nbr_remain_day, 0) = 0 THEN 'nbr_remain_day' END, CASE WHEN COALESCE(t.nn_es_profits, 0) = 0 THEN 'es_profits' END, CASE WHEN COALESCE(t.nn_cob_dt, 0) = 0 THEN 'cob_dt' END], lambda x: x IS NOT NULL)) AS null_columns
  FROM s LEFT JOIN t ON s.cob_dt = t.cob_dt
)
SELECT cob_dt, source_rows, target_rows, source_keys, target_keys, null_columns,
       source_rows = target_rows AND source_keys = target_keys AND len(null_columns) = 0 AS passed
FROM j
