-- Per order: lines, products, value, first sale and customers of the sales fact.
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
)
SELECT order_id, count(*) AS lines, count(DISTINCT product_id) AS products, sum(sales_value) AS order_value,
       min(sales_timestamp) AS first_sale, count(DISTINCT customer_id) AS customers
FROM fact GROUP BY order_id
