-- Groups of two or more identical transfer rows.
SELECT cif, cid, from_cid, to_cid, amount, event_ts, cob_dt, COUNT(*) AS copies
FROM dda_transfers
GROUP BY ALL
HAVING COUNT(*) >= 2
