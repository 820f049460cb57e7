-- Value and margin per brand and category of the current product row.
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
unique_rows AS (
    SELECT product_id, sku, name, product_description, package_type, product_category, product_size, product_unit_size_desc, package_weight, package_weight_unit, package_color_code, brand_name, price, last_price, status, created_time, min(src_seq) AS src_seq
    FROM product_load
    GROUP BY ALL
),
accepted AS (
    SELECT f.* FROM unique_rows f
    WHERE NOT EXISTS (SELECT 1 FROM audit_rules r WHERE r.enabled AND r.kind = 'predicate' AND r.table_name = 'product_load'
        AND ((r.audit_rule_id = 'check_prod_01' AND coalesce(f.package_weight_unit NOT IN ('gm', 'kg', 'mg'), false))
        OR (r.audit_rule_id = 'check_prod_02' AND coalesce(f.status NOT IN (0, 1), false))
        OR (r.audit_rule_id = 'check_prod_03' AND coalesce(f.product_id IS NULL OR f.sku IS NULL OR f.name IS NULL OR f.price IS NULL OR f.created_time IS NULL, false))))
),
cur AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY product_id, sku ORDER BY created_time DESC, src_seq DESC) = 1
)
SELECT c.brand_name, c.product_category, count(*) AS lines, sum(f.sales_value) AS sales_value, sum(f.margin) AS margin,
       CASE WHEN sum(f.sales_value) <> 0 THEN CAST(sum(f.margin) AS DOUBLE) / CAST(sum(f.sales_value) AS DOUBLE) END AS margin_ratio
FROM fact f LEFT JOIN cur c ON c.product_id = f.product_id AND c.sku = f.product_sku
GROUP BY c.brand_name, c.product_category
