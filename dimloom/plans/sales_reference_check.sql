-- Sales lines with a date key outside 2022-2024 or an unknown customer.
WITH cal AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key
    FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)
),
known AS (
    SELECT customer_id FROM customer_load WHERE customer_id IS NOT NULL
    UNION SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL
)
SELECT s.*,
       s.sales_date_key IS NOT NULL AND s.sales_date_key NOT IN (SELECT date_key FROM cal) AS missing_date,
       s.customer_id IS NOT NULL AND s.customer_id NOT IN (SELECT customer_id FROM known) AS missing_customer
FROM sales_load s
WHERE (s.sales_date_key IS NOT NULL AND s.sales_date_key NOT IN (SELECT date_key FROM cal))
   OR (s.customer_id IS NOT NULL AND s.customer_id NOT IN (SELECT customer_id FROM known))
