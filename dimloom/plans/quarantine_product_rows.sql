-- Deduplicated product rows breaking an enabled predicate rule, with the sorted rule ids.
WITH pdedup AS (
    SELECT product_id, sku, name, product_description, package_type, product_category, product_size, product_unit_size_desc, package_weight, package_weight_unit, package_color_code, brand_name, price, last_price, status, created_time, min(src_seq) AS src_seq, batch_id
    FROM product_load
    GROUP BY ALL
),
hits AS (
    SELECT f.src_seq, f.batch_id, r.audit_rule_id
    FROM pdedup f JOIN audit_rules r ON r.enabled AND r.kind = 'predicate' AND r.table_name = 'product_load'
    WHERE (r.audit_rule_id = 'check_prod_01' AND coalesce(f.package_weight_unit NOT IN ('gm', 'kg', 'mg'), false))
        OR (r.audit_rule_id = 'check_prod_02' AND coalesce(f.status NOT IN (0, 1), false))
        OR (r.audit_rule_id = 'check_prod_03' AND coalesce(f.product_id IS NULL OR f.sku IS NULL OR f.name IS NULL OR f.price IS NULL OR f.created_time IS NULL, false))
),
failed AS (
    SELECT src_seq, batch_id, list_sort(list_distinct(list(audit_rule_id))) AS failed_rules FROM hits GROUP BY ALL
)
SELECT p.*, failed.failed_rules FROM pdedup p JOIN failed ON failed.src_seq = p.src_seq AND failed.batch_id = p.batch_id
