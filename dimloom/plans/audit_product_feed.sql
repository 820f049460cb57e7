-- Product audit log per batch: predicate violations of deduplicated rows plus SKU conflicts.
WITH pdedup AS (
    SELECT product_id, sku, name, product_description, package_type, product_category, product_size, product_unit_size_desc, package_weight, package_weight_unit, package_color_code, brand_name, price, last_price, status, created_time, min(src_seq) AS src_seq, batch_id
    FROM product_load
    GROUP BY ALL
),
shared AS (
    SELECT batch_id, sku FROM (SELECT DISTINCT batch_id, sku, product_id FROM pdedup WHERE sku IS NOT NULL)
    GROUP BY batch_id, sku HAVING count(*) > 1
),
uniq_log AS (
    SELECT DISTINCT p.batch_id, p.sku, p.product_id
    FROM (SELECT DISTINCT batch_id, sku, product_id FROM pdedup) p
    JOIN shared s ON s.batch_id = p.batch_id AND s.sku = p.sku
)
SELECT f.batch_id, concat_ws(', ', f.product_id, f.sku) AS record_id, 'product_load' AS table_name, r.audit_rule_id, r.description
FROM pdedup f
JOIN audit_rules r ON r.enabled AND r.kind = 'predicate' AND r.table_name = 'product_load'
WHERE (r.audit_rule_id = 'check_prod_01' AND coalesce(f.package_weight_unit NOT IN ('gm', 'kg', 'mg'), false))
        OR (r.audit_rule_id = 'check_prod_02' AND coalesce(f.status NOT IN (0, 1), false))
        OR (r.audit_rule_id = 'check_prod_03' AND coalesce(f.product_id IS NULL OR f.sku IS NULL OR f.name IS NULL OR f.price IS NULL OR f.created_time IS NULL, false))
UNION ALL
SELECT u.batch_id, coalesce(u.product_id, '') AS record_id, 'product_load' AS table_name, r.audit_rule_id, r.description
FROM uniq_log u JOIN audit_rules r ON r.audit_rule_id = 'unique_prod_01' AND r.enabled
