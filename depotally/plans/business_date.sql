-- Business date in Asia/Ho_Chi_Minh (UTC+7, no daylight saving) of each broker timestamp read as UTC.
SELECT "partition", "offset", strftime(CAST("timestamp" + INTERVAL 7 HOUR AS DATE), '%Y-%m-%d') AS business_date
FROM load_messages
