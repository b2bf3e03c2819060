-- Monthly counts and sums of money in and out per demand account.
WITH m AS (
  SELECT cif, cid, CAST(date_trunc('month', cob_dt) AS DATE) AS month,
         COUNT(*) FILTER (WHERE from_cid IS NULL) AS n_in,
         CAST(COALESCE(SUM(amount) FILTER (WHERE from_cid IS NULL), 0) AS DECIMAL(38,2)) AS sum_in,
         COUNT(*) FILTER (WHERE from_cid IS NOT NULL AND to_cid IS NULL) AS n_out,
         CAST(COALESCE(SUM(amount) FILTER (WHERE from_cid IS NOT NULL AND to_cid IS NULL), 0) AS DECIMAL(38,2)) AS sum_out
  FROM dda_transfers GROUP BY ALL
)
SELECT *, CAST(sum_in - sum_out AS DECIMAL(38,2)) AS net FROM m
