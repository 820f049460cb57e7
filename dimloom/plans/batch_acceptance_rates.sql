-- Input, removed, failing and passing rows and the pass ratio per feed and batch.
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
flags AS (
    SELECT 'customer_load' AS table_name, f.batch_id, EXISTS (SELECT 1 FROM audit_rules r WHERE r.enabled AND r.kind = 'predicate' AND r.table_name = 'customer_load'
        AND ((r.audit_rule_id = 'check_cust_01' AND coalesce(f.account_status NOT IN (0, 1), false))
        OR (r.audit_rule_id = 'check_cust_02' AND coalesce(f.customer_type NOT IN ('S', 'P', 'M'), false))
        OR (r.audit_rule_id = 'check_cust_03' AND coalesce(f.gender NOT IN ('M', 'F', 'O'), false))
        OR (r.audit_rule_id = 'check_cust_04' AND coalesce(f.customer_class NOT IN (1, 2, 3, 4, 5), false))
        OR (r.audit_rule_id = 'check_cust_05' AND coalesce(f.customer_band NOT IN ('A', 'B', 'C', 'D', 'E'), false))
        OR (r.audit_rule_id = 'check_cust_06' AND coalesce(f.credit_score NOT BETWEEN 0 AND 800, false))
        OR (r.audit_rule_id = 'check_cust_07' AND coalesce(f.income_level NOT IN (1, 2, 3, 4, 5), false))
        OR (r.audit_rule_id = 'check_cust_08' AND coalesce(f.customer_id IS NULL OR f.account_status IS NULL OR f.customer_type IS NULL OR f.email IS NULL OR f.dob IS NULL OR f.phone_number IS NULL OR f.address IS NULL OR f.created_time IS NULL, false))
        OR (r.audit_rule_id = 'check_cust_09' AND coalesce(split_part(f.address, '|', 2) = '' OR split_part(f.address, '|', 3) = '' OR split_part(f.address, '|', 4) = '' OR split_part(f.address, '|', 5) = '', false))
        OR (r.audit_rule_id = 'check_cust_10' AND coalesce(f.customer_occupation_category NOT IN ('Retired', 'Job', 'Business', 'Social', 'Student'), false)))) AS failed FROM cdedup f
    UNION ALL
    SELECT 'product_load', f.batch_id, EXISTS (SELECT 1 FROM audit_rules r WHERE r.enabled AND r.kind = 'predicate' AND r.table_name = 'product_load'
        AND ((r.audit_rule_id = 'check_prod_01' AND coalesce(f.package_weight_unit NOT IN ('gm', 'kg', 'mg'), false))
        OR (r.audit_rule_id = 'check_prod_02' AND coalesce(f.status NOT IN (0, 1), false))
        OR (r.audit_rule_id = 'check_prod_03' AND coalesce(f.product_id IS NULL OR f.sku IS NULL OR f.name IS NULL OR f.price IS NULL OR f.created_time IS NULL, false)))) FROM pdedup f
    UNION ALL
    SELECT 'sales_load', f.batch_id, EXISTS (SELECT 1 FROM audit_rules r WHERE r.enabled AND r.kind = 'predicate' AND r.table_name = 'sales_load'
        AND ((r.audit_rule_id = 'check_sales_01' AND coalesce(f.sales_date_key IS NULL OR f.customer_id IS NULL, false)))) FROM sdedup f
),
inputs AS (
    SELECT 'customer_load' AS table_name, batch_id, count(*) AS input_rows FROM customer_load GROUP BY batch_id
    UNION ALL SELECT 'product_load', batch_id, count(*) FROM product_load GROUP BY batch_id
    UNION ALL SELECT 'sales_load', batch_id, count(*) FROM sales_load GROUP BY batch_id
),
kept AS (
    SELECT table_name, batch_id, count(*) AS remaining, count(*) FILTER (WHERE failed) AS failed_rows,
           count(*) FILTER (WHERE NOT failed) AS passed_rows
    FROM flags GROUP BY table_name, batch_id
)
SELECT i.table_name, i.batch_id, i.input_rows, i.input_rows - k.remaining AS duplicates_removed,
       k.failed_rows, k.passed_rows, CAST(k.passed_rows AS DOUBLE) / k.remaining AS pass_ratio
FROM inputs i JOIN kept k ON k.table_name = i.table_name AND k.batch_id = i.batch_id
