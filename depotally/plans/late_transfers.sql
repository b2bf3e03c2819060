-- Transfers booked on another business date than the day they happened, by lag in days.
SELECT cob_dt, CAST(cob_dt - CAST(event_ts AS DATE) AS INTEGER) AS lag_days, COUNT(*) AS transfers
FROM dda_transfers
WHERE cob_dt <> CAST(event_ts AS DATE)
GROUP BY ALL
