-- Success rows the deposit staging load appends: one per business date it holds.
SELECT DISTINCT CAST(5 AS BIGINT) AS job_id, 'stg_prf_dep' AS table_name, cob_dt, 'S' AS status
FROM deposit_daily
