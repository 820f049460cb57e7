-- Every distinct sales line breaking an enabled predicate rule, with its hash key and rule ids.
WITH sdedup AS (
    SELECT DISTINCT * FROM sales_load
),
hits AS (
    SELECT f.*, r.audit_rule_id
    FROM sdedup f JOIN audit_rules r ON r.enabled AND r.kind = 'predicate' AND r.table_name = 'sales_load'
    WHERE (r.audit_rule_id = 'check_sales_01' AND coalesce(f.sales_date_key IS NULL OR f.customer_id IS NULL, false))
)
SELECT sales_date_key, customer_id, product_id, product_sku, order_id, unit_price, unit_cost, quantity, sales_timestamp, created_time, batch_id, regexp_replace(md5(product_id || product_sku), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS hash_key,
       list_sort(list_distinct(list(audit_rule_id))) AS failed_rules
FROM hits
GROUP BY ALL
