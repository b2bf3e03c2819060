-- Branch deposit totals with the branch's name and address of the same date.
WITH totals AS (
{{branch_deposit_totals}}
), names AS (
  SELECT DISTINCT branch_id, cob_dt, branch_name, address FROM branch_daily
)
SELECT t.rm_branch_id, n.branch_name, n.address, t.cob_dt, t.accounts, t.casa, t.short_term, t.long_term
FROM totals AS t LEFT JOIN names AS n ON n.branch_id = t.rm_branch_id AND n.cob_dt = t.cob_dt
