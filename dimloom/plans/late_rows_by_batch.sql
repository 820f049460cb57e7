-- Rows per feed and batch that took effect before the batch's month, and the largest lag.
WITH allrows AS (
    SELECT 'customer_load' AS table_name, batch_id, created_time FROM customer_load
    UNION ALL SELECT 'product_load', batch_id, created_time FROM product_load
    UNION ALL SELECT 'sales_load', batch_id, created_time FROM sales_load
), b AS (
    SELECT *, CAST(DATE '2022-01-01' + (batch_id - 1) * INTERVAL 1 MONTH AS TIMESTAMP) AS month_start FROM allrows
)
SELECT table_name, batch_id, count(*) AS rows,
       count(*) FILTER (WHERE created_time < month_start) AS late_rows,
       CAST(max(floor((epoch_us(month_start) - epoch_us(created_time)) / 86400000000.0))
            FILTER (WHERE created_time < month_start) AS INTEGER) AS max_lag_days
FROM b GROUP BY table_name, batch_id
