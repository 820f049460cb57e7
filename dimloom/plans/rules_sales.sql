-- One log row per sales line (repeats included) and enabled predicate rule it breaks.
SELECT regexp_replace(md5(f.product_id || f.product_sku), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS record_id, 'sales_load' AS table_name, r.audit_rule_id, r.description,
       f.order_id, f.batch_id
FROM sales_load f
JOIN audit_rules r ON r.enabled AND r.kind = 'predicate' AND r.table_name = 'sales_load'
WHERE (r.audit_rule_id = 'check_sales_01' AND coalesce(f.sales_date_key IS NULL OR f.customer_id IS NULL, false))
