-- One log row per product row (repeats included) and enabled predicate rule it breaks.
SELECT concat_ws(', ', f.product_id, f.sku) AS record_id, 'product_load' AS table_name, r.audit_rule_id,
       r.description, f.src_seq, f.batch_id
FROM product_load f
JOIN audit_rules r ON r.enabled AND r.kind = 'predicate' AND r.table_name = 'product_load'
WHERE (r.audit_rule_id = 'check_prod_01' AND coalesce(f.package_weight_unit NOT IN ('gm', 'kg', 'mg'), false))
        OR (r.audit_rule_id = 'check_prod_02' AND coalesce(f.status NOT IN (0, 1), false))
        OR (r.audit_rule_id = 'check_prod_03' AND coalesce(f.product_id IS NULL OR f.sku IS NULL OR f.name IS NULL OR f.price IS NULL OR f.created_time IS NULL, false))
