-- The hundred customers with the largest summed year-to-date deposits on 2024-04-30.
WITH per_cif AS (
  SELECT cif, CAST(SUM(ytd_all_deposit) AS DECIMAL(38,2)) AS ytd_all_deposit
  FROM ({{deposit_summary_asof}}) AS s GROUP BY cif
), ranked AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY ytd_all_deposit DESC NULLS LAST, cif ASC) AS INTEGER) AS rank,
         cif, ytd_all_deposit
  FROM per_cif
)
SELECT * FROM ranked WHERE rank <= 100
