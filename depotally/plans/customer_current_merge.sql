-- The customer current table after merging every date's change rows in date
-- order: per account, its latest history row, kept when it is an insert or update.
WITH history AS (
{{curated_customer}}
), latest AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY cif, cid ORDER BY load_dt DESC) AS rn FROM history
)
SELECT cif, cid, name, age, sex, priority, cob_dt
FROM latest
WHERE rn = 1 AND change_type IN ('I', 'U')
