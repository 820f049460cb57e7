-- Violations and distinct records per feed, batch and rule over the three feed audits.
WITH cdedup AS (
    SELECT customer_id, account_status, customer_type, name, gender, email, dob, phone_number, address, customer_class, customer_band, credit_score, income_level, customer_occupation_category, created_time, min(src_seq) AS src_seq, batch_id
    FROM customer_load
    GROUP BY ALL
),
pdedup AS (
    SELECT product_id, sku, name, product_description, package_type, product_category, product_size, product_unit_size_desc, package_weight, package_weight_unit, package_color_code, brand_name, price, last_price, status, created_time, min(src_seq) AS src_seq, batch_id
    FROM product_load
    GROUP BY ALL
),
sdedup AS (
    SELECT DISTINCT * FROM sales_load
),
shared_e AS (
    SELECT batch_id, email FROM (SELECT DISTINCT batch_id, email, customer_id FROM cdedup WHERE email IS NOT NULL)
    GROUP BY batch_id, email HAVING count(*) > 1
),
uniq_e AS (
    SELECT DISTINCT p.batch_id, p.email, p.customer_id
    FROM (SELECT DISTINCT batch_id, email, customer_id FROM cdedup) p
    JOIN shared_e s ON s.batch_id = p.batch_id AND s.email = p.email
),
shared_s AS (
    SELECT batch_id, sku FROM (SELECT DISTINCT batch_id, sku, product_id FROM pdedup WHERE sku IS NOT NULL)
    GROUP BY batch_id, sku HAVING count(*) > 1
),
uniq_s AS (
    SELECT DISTINCT p.batch_id, p.sku, p.product_id
    FROM (SELECT DISTINCT batch_id, sku, product_id FROM pdedup) p
    JOIN shared_s s ON s.batch_id = p.batch_id AND s.sku = p.sku
),
logs AS (
    SELECT f.batch_id, f.customer_id AS record_id, 'customer_load' AS table_name, r.audit_rule_id
    FROM cdedup f JOIN audit_rules r ON r.enabled AND r.kind = 'predicate' AND r.table_name = 'customer_load'
    WHERE (r.audit_rule_id = 'check_cust_01' AND coalesce(f.account_status NOT IN (0, 1), false))
        OR (r.audit_rule_id = 'check_cust_02' AND coalesce(f.customer_type NOT IN ('S', 'P', 'M'), false))
        OR (r.audit_rule_id = 'check_cust_03' AND coalesce(f.gender NOT IN ('M', 'F', 'O'), false))
        OR (r.audit_rule_id = 'check_cust_04' AND coalesce(f.customer_class NOT IN (1, 2, 3, 4, 5), false))
        OR (r.audit_rule_id = 'check_cust_05' AND coalesce(f.customer_band NOT IN ('A', 'B', 'C', 'D', 'E'), false))
        OR (r.audit_rule_id = 'check_cust_06' AND coalesce(f.credit_score NOT BETWEEN 0 AND 800, false))
        OR (r.audit_rule_id = 'check_cust_07' AND coalesce(f.income_level NOT IN (1, 2, 3, 4, 5), false))
        OR (r.audit_rule_id = 'check_cust_08' AND coalesce(f.customer_id IS NULL OR f.account_status IS NULL OR f.customer_type IS NULL OR f.email IS NULL OR f.dob IS NULL OR f.phone_number IS NULL OR f.address IS NULL OR f.created_time IS NULL, false))
        OR (r.audit_rule_id = 'check_cust_09' AND coalesce(split_part(f.address, '|', 2) = '' OR split_part(f.address, '|', 3) = '' OR split_part(f.address, '|', 4) = '' OR split_part(f.address, '|', 5) = '', false))
        OR (r.audit_rule_id = 'check_cust_10' AND coalesce(f.customer_occupation_category NOT IN ('Retired', 'Job', 'Business', 'Social', 'Student'), false))
    UNION ALL
    SELECT u.batch_id, coalesce(u.customer_id, ''), 'customer_load', r.audit_rule_id
    FROM uniq_e u JOIN audit_rules r ON r.audit_rule_id = 'unique_cust_01' AND r.enabled
    UNION ALL
    SELECT f.batch_id, concat_ws(', ', f.product_id, f.sku), 'product_load', r.audit_rule_id
    FROM pdedup f JOIN audit_rules r ON r.enabled AND r.kind = 'predicate' AND r.table_name = 'product_load'
    WHERE (r.audit_rule_id = 'check_prod_01' AND coalesce(f.package_weight_unit NOT IN ('gm', 'kg', 'mg'), false))
        OR (r.audit_rule_id = 'check_prod_02' AND coalesce(f.status NOT IN (0, 1), false))
        OR (r.audit_rule_id = 'check_prod_03' AND coalesce(f.product_id IS NULL OR f.sku IS NULL OR f.name IS NULL OR f.price IS NULL OR f.created_time IS NULL, false))
    UNION ALL
    SELECT u.batch_id, coalesce(u.product_id, ''), 'product_load', r.audit_rule_id
    FROM uniq_s u JOIN audit_rules r ON r.audit_rule_id = 'unique_prod_01' AND r.enabled
    UNION ALL
    SELECT f.batch_id, regexp_replace(md5(f.product_id || f.product_sku), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5'), 'sales_load', r.audit_rule_id
    FROM sdedup f JOIN audit_rules r ON r.enabled AND r.kind = 'predicate' AND r.table_name = 'sales_load'
    WHERE (r.audit_rule_id = 'check_sales_01' AND coalesce(f.sales_date_key IS NULL OR f.customer_id IS NULL, false))
)
SELECT table_name, batch_id, audit_rule_id, count(*) AS violations, count(DISTINCT record_id) AS distinct_records
FROM logs GROUP BY table_name, batch_id, audit_rule_id
