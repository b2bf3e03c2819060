-- Positions opened, closed and kept between each deposit date and the previous one present.
WITH positions AS (
  SELECT DISTINCT cif, cid, type, close_date, cob_dt FROM deposit_daily
), steps AS (
  SELECT cob_dt AS prev_dt, LEAD(cob_dt) OVER (ORDER BY cob_dt) AS cob_dt
  FROM (SELECT DISTINCT cob_dt FROM deposit_daily) AS d
), n AS (
  SELECT p.*, s.prev_dt FROM positions AS p JOIN steps AS s ON p.cob_dt = s.cob_dt
), o AS (
  SELECT p.cif, p.cid, p.type, p.close_date, s.cob_dt, s.prev_dt
  FROM positions AS p JOIN steps AS s ON p.cob_dt = s.prev_dt WHERE s.cob_dt IS NOT NULL
)
SELECT COALESCE(n.cob_dt, o.cob_dt) AS cob_dt, COALESCE(n.prev_dt, o.prev_dt) AS prev_dt,
       COUNT(*) FILTER (WHERE o.cid IS NULL) AS opened,
       COUNT(*) FILTER (WHERE n.cid IS NULL) AS closed,
       COUNT(*) FILTER (WHERE n.cid IS NOT NULL AND o.cid IS NOT NULL) AS kept
FROM n FULL OUTER JOIN o
  ON n.cif = o.cif AND n.cid = o.cid AND n.type IS NOT DISTINCT FROM o.type
 AND n.close_date = o.close_date AND n.cob_dt = o.cob_dt
GROUP BY ALL
