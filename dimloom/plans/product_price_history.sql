-- Price periods per product and SKU.
WITH unique_rows AS (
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
ticks AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY product_id, sku, created_time ORDER BY src_seq DESC) = 1
),
marked AS (
    SELECT *, lag(price) OVER (PARTITION BY product_id, sku ORDER BY created_time) AS prev_price,
              row_number() OVER (PARTITION BY product_id, sku ORDER BY created_time) AS pos
    FROM ticks
),
starts AS (SELECT * FROM marked WHERE pos = 1 OR prev_price IS DISTINCT FROM price)
SELECT product_id, sku, created_time AS valid_from,
       lead(created_time) OVER (PARTITION BY product_id, sku ORDER BY created_time) AS valid_to,
       price, prev_price AS previous_price
FROM starts
