-- The customer dimension as it stood on 2024-04-14, from history rows alone:
-- per account, its latest history row loaded on or before that date, kept
-- when it is an insert or update.
WITH history AS (
{{curated_customer}}
), latest AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY cif, cid ORDER BY load_dt DESC) AS rn
  FROM history
  WHERE load_dt <= DATE '2024-04-14'
)
SELECT cif, cid, name, age, sex, priority, cob_dt
FROM latest
WHERE rn = 1 AND change_type IN ('I', 'U')
