-- Customer audit log per batch: predicate violations of deduplicated rows plus email conflicts.
WITH cdedup AS (
    SELECT customer_id, account_status, customer_type, name, gender, email, dob, phone_number, address, customer_class, customer_band, credit_score, income_level, customer_occupation_category, created_time, min(src_seq) AS src_seq, batch_id
    FROM customer_load
    GROUP BY ALL
),
shared AS (
    SELECT batch_id, email FROM (SELECT DISTINCT batch_id, email, customer_id FROM cdedup WHERE email IS NOT NULL)
    GROUP BY batch_id, email HAVING count(*) > 1
),
uniq_log AS (
    SELECT DISTINCT p.batch_id, p.email, p.customer_id
    FROM (SELECT DISTINCT batch_id, email, customer_id FROM cdedup) p
    JOIN shared s ON s.batch_id = p.batch_id AND s.email = p.email
)
SELECT f.batch_id, f.customer_id AS record_id, 'customer_load' AS table_name, r.audit_rule_id, r.description
FROM cdedup f
JOIN audit_rules r ON r.enabled AND r.kind = 'predicate' AND r.table_name = 'customer_load'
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
SELECT u.batch_id, coalesce(u.customer_id, '') AS record_id, 'customer_load' AS table_name, r.audit_rule_id, r.description
FROM uniq_log u JOIN audit_rules r ON r.audit_rule_id = 'unique_cust_01' AND r.enabled
