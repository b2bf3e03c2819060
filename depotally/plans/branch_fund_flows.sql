-- Money moved between accounts, by the branches that manage the sending and the receiving one; NULL is a branch too.
WITH moved AS (
  SELECT t.cob_dt, s.rm_branch_id AS sender, r.rm_branch_id AS receiver, COALESCE(t.amount, 0) AS amount
  FROM dda_transfers t
  LEFT JOIN crm_customer_daily s ON s.cob_dt = t.cob_dt AND s.cid = trim(t.from_cid)
  LEFT JOIN crm_customer_daily r ON r.cob_dt = t.cob_dt AND r.cid = trim(t.to_cid)
  WHERE t.from_cid IS NOT NULL AND t.to_cid IS NOT NULL AND t.cob_dt IN (SELECT cob_dt FROM crm_customer_daily)
), sides AS (
  SELECT receiver AS rm_branch_id, cob_dt, amount AS received, 0 AS sent, 0 AS internal FROM moved WHERE sender IS DISTINCT FROM receiver
  UNION ALL
  SELECT sender, cob_dt, 0, amount, 0 FROM moved WHERE sender IS DISTINCT FROM receiver
  UNION ALL
  SELECT sender, cob_dt, 0, 0, amount FROM moved WHERE sender IS NOT DISTINCT FROM receiver
)
SELECT rm_branch_id, cob_dt, CAST(SUM(received) AS DECIMAL(38,2)) AS received, CAST(SUM(sent) AS DECIMAL(38,2)) AS sent,
       CAST(SUM(internal) AS DECIMAL(38,2)) AS internal, CAST(SUM(received) - SUM(sent) AS DECIMAL(38,2)) AS net
FROM sides GROUP BY rm_branch_id, cob_dt
