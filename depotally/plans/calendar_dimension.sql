-- One row per day from January 1 of the first deposit date's year to the last
-- deposit date, with period-start flags and 1-based day ordinals.
WITH bounds AS (
  SELECT CAST(date_trunc('year', MIN(cob_dt)) AS DATE) AS lo, MAX(cob_dt) AS hi FROM deposit_daily
), days AS (
  SELECT CAST(d AS DATE) AS cob_dt FROM bounds, generate_series(lo, hi, INTERVAL 1 DAY) AS t(d)
)
SELECT cob_dt,
       CAST(cob_dt = CAST(date_trunc('month', cob_dt) AS DATE) AS INTEGER) AS first_month,
       CAST(cob_dt = CAST(date_trunc('quarter', cob_dt) AS DATE) AS INTEGER) AS first_quarter,
       CAST(cob_dt = CAST(date_trunc('year', cob_dt) AS DATE) AS INTEGER) AS first_year,
       CAST(cob_dt - CAST(date_trunc('month', cob_dt) AS DATE) + 1 AS INTEGER) AS number_of_month,
       CAST(cob_dt - CAST(date_trunc('quarter', cob_dt) AS DATE) + 1 AS INTEGER) AS number_of_quarter,
       CAST(cob_dt - CAST(date_trunc('year', cob_dt) AS DATE) + 1 AS INTEGER) AS number_of_year
FROM days
