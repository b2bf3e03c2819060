-- Transfers whose account has no deposit row on their business date.
SELECT * FROM dda_transfers AS t
WHERE NOT EXISTS (SELECT 1 FROM deposit_daily AS d
                  WHERE d.cif = t.cif AND d.cid = t.cid AND d.cob_dt = t.cob_dt)
