-- One load request per table and business date that a ready message asks for, with the upstreams still missing.
WITH requests AS (
  SELECT table_name, CAST("timestamp" + INTERVAL 7 HOUR AS DATE) AS cob_dt,
         COUNT(*) AS messages, MIN("timestamp") AS first_ts
  FROM ({{stream_decode_messages}}) AS good
  GROUP BY ALL
), counted AS (
  SELECT r.*, (SELECT COUNT(DISTINCT e.table_name_before) FROM table_edges e
               WHERE e.table_name_after = r.table_name
                 AND NOT EXISTS (SELECT 1 FROM load_log l WHERE l.table_name = e.table_name_before
                                 AND l.cob_dt = r.cob_dt AND l.status IN ('S', 's'))) AS missing
  FROM requests r
)
SELECT table_name, cob_dt, messages, first_ts, missing, missing = 0 AS ready FROM counted
