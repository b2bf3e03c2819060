-- Deposit extract lines parsed by position into typed rows; header, blank and malformed lines excluded.
WITH data AS (
  SELECT file_name, line_number, line,
         string_split(regexp_replace(trim(line), ';$', ''), ',') AS f
  FROM extract_lines
  WHERE line_number <> 1 AND trim(line) <> ''
), fields AS (
  SELECT file_name, line_number, line, len(f) AS n,
         NULLIF(trim(f[1]), '') AS cif, NULLIF(trim(f[2]), '') AS cid, NULLIF(trim(f[3]), '') AS status,
         NULLIF(trim(f[4]), '') AS balance, NULLIF(trim(f[5]), '') AS type,
         NULLIF(trim(f[6]), '') AS close_date, NULLIF(trim(f[7]), '') AS interest_rate,
         NULLIF(trim(f[8]), '') AS cob_dt
  FROM data
), parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(close_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(TRY_STRPTIME(close_date, '%Y-%m-%d') AS DATE) END AS close_d,
         CASE WHEN regexp_full_match(cob_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(TRY_STRPTIME(cob_dt, '%Y-%m-%d') AS DATE) END AS cob_d
  FROM fields
), checked AS (
  SELECT *,
         CASE WHEN n <> 8 THEN 'field_count'
              WHEN (balance IS NOT NULL AND NOT regexp_full_match(balance, '-?[0-9]+(\.[0-9]{0,2})?'))
                OR (interest_rate IS NOT NULL AND NOT regexp_full_match(interest_rate, '-?[0-9]+(\.[0-9]{0,4})?'))
                THEN 'bad_number'
              WHEN (close_date IS NOT NULL AND close_d IS NULL) OR (cob_dt IS NOT NULL AND cob_d IS NULL)
                THEN 'bad_date'
         END AS reason
  FROM parsed
)
SELECT file_name, line_number, cif, cid, status, TRY_CAST(balance AS DECIMAL(18,2)) AS balance, type,
       close_d AS close_date, TRY_CAST(interest_rate AS DECIMAL(9,4)) AS interest_rate, cob_d AS cob_dt
FROM checked
WHERE reason IS NULL
