-- The period-to-date deposit summary of the business date 2024-04-30.
SELECT * FROM (
{{deposit_summary}}
) AS summary
WHERE cob_dt = DATE '2024-04-30'
