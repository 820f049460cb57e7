-- Violation counts of the sales fact's constraints.
WITH sdedup AS (
    SELECT DISTINCT * FROM sales_load
),
fact AS (
    SELECT f.*, CAST(quantity * unit_price AS DECIMAL(9,2)) AS sales_value,
           CAST(quantity * unit_cost AS DECIMAL(9,2)) AS sales_cost,
           CAST(CAST(quantity * unit_price AS DECIMAL(9,2)) - CAST(quantity * unit_cost AS DECIMAL(9,2)) AS DECIMAL(9,2)) AS margin
    FROM sdedup f
    WHERE NOT EXISTS (SELECT 1 FROM audit_rules r WHERE r.enabled AND r.kind = 'predicate' AND r.table_name = 'sales_load'
        AND ((r.audit_rule_id = 'check_sales_01' AND coalesce(f.sales_date_key IS NULL OR f.customer_id IS NULL, false))))
),
cal AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key
    FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)
),
known AS (
    SELECT customer_id FROM customer_load WHERE customer_id IS NOT NULL
    UNION SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL
)
SELECT 'not_null' AS check_name, count(*) FILTER (WHERE sales_date_key IS NULL OR customer_id IS NULL OR product_sku IS NULL
                                    OR order_id IS NULL OR unit_price IS NULL OR unit_cost IS NULL) AS violations FROM fact
UNION ALL SELECT 'unknown_date', count(*) FILTER (WHERE sales_date_key IS NOT NULL AND sales_date_key NOT IN (SELECT date_key FROM cal)) FROM fact
UNION ALL SELECT 'unknown_customer', count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM known)) FROM fact
UNION ALL SELECT 'negative_quantity', count(*) FILTER (WHERE quantity < 0) FROM fact
UNION ALL SELECT 'zero_quantity', count(*) FILTER (WHERE quantity = 0) FROM fact
UNION ALL SELECT 'date_mismatch', count(*) FILTER (WHERE sales_date_key IS NOT NULL AND sales_timestamp IS NOT NULL
                                    AND sales_date_key <> CAST(strftime(sales_timestamp, '%Y%m%d') AS INTEGER)) FROM fact
