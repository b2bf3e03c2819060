-- Accounts per product and date with the product's name and status of that date.
WITH counts AS (
  SELECT product_id, cob_dt, COUNT(DISTINCT (cif, cid)) AS accounts FROM crm_customer_daily GROUP BY product_id, cob_dt
), names AS (
  SELECT DISTINCT product_id, cob_dt, product_name, status FROM product_daily
)
SELECT c.product_id, c.cob_dt, c.accounts, n.product_name, n.status
FROM counts AS c LEFT JOIN names AS n ON c.product_id = n.product_id AND c.cob_dt = n.cob_dt
