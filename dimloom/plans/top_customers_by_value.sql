-- Per year, the 20 customers with the highest sales value.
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
totals AS (
    SELECT CAST(year(sales_timestamp) AS INTEGER) AS year, customer_id, sum(sales_value) AS sales_value
    FROM fact WHERE customer_id IS NOT NULL AND sales_timestamp IS NOT NULL AND sales_value IS NOT NULL
    GROUP BY ALL
)
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY sales_value DESC, customer_id) AS INTEGER) AS rank,
       customer_id, sales_value
FROM totals
QUALIFY rank <= 20
