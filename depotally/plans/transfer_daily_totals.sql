-- Daily counts and amounts of incoming, outgoing and between-account transfers.
SELECT cob_dt, COUNT(*) AS transfers,
       CAST(COALESCE(SUM(amount) FILTER (WHERE from_cid IS NULL), 0) AS DECIMAL(38,2)) AS inflow,
       CAST(COALESCE(SUM(amount) FILTER (WHERE from_cid IS NOT NULL AND to_cid IS NULL), 0) AS DECIMAL(38,2)) AS outflow,
       CAST(COALESCE(SUM(amount) FILTER (WHERE from_cid IS NOT NULL AND to_cid IS NOT NULL), 0) AS DECIMAL(38,2)) AS "between"
FROM dda_transfers
GROUP BY cob_dt
