-- Value, margin and weekend lines per calendar month.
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
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
       count(*) AS lines, count(*) FILTER (WHERE isodow(d) >= 6) AS weekend_lines,
       sum(sales_value) AS sales_value, sum(margin) AS margin
FROM (SELECT f.*, strptime(CAST(f.sales_date_key AS VARCHAR), '%Y%m%d')::DATE AS d FROM fact f
      WHERE f.sales_date_key IS NOT NULL) x
WHERE d BETWEEN (SELECT min(CAST(sales_timestamp AS DATE)) FROM sales_load)
            AND (SELECT max(CAST(sales_timestamp AS DATE)) FROM sales_load)
GROUP BY ALL
