-- Deposit rows whose type is neither demand nor a whole number of months, per date and type.
SELECT cob_dt, type, COUNT(*) AS deposit_rows
FROM deposit_daily
WHERE type IS NULL OR (type <> 'DDL' AND TRY_CAST(type AS INTEGER) IS NULL)
GROUP BY cob_dt, type
