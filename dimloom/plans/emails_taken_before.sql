-- Emails that another customer had already brought in an earlier batch.
WITH accepted AS (
    SELECT * FROM customer_load f
    WHERE NOT EXISTS (SELECT 1 FROM audit_rules r WHERE r.enabled AND r.kind = 'predicate' AND r.table_name = 'customer_load'
        AND ((r.audit_rule_id = 'check_cust_01' AND coalesce(f.account_status NOT IN (0, 1), false))
        OR (r.audit_rule_id = 'check_cust_02' AND coalesce(f.customer_type NOT IN ('S', 'P', 'M'), false))
        OR (r.audit_rule_id = 'check_cust_03' AND coalesce(f.gender NOT IN ('M', 'F', 'O'), false))
        OR (r.audit_rule_id = 'check_cust_04' AND coalesce(f.customer_class NOT IN (1, 2, 3, 4, 5), false))
        OR (r.audit_rule_id = 'check_cust_05' AND coalesce(f.customer_band NOT IN ('A', 'B', 'C', 'D', 'E'), false))
        OR (r.audit_rule_id = 'check_cust_06' AND coalesce(f.credit_score NOT BETWEEN 0 AND 800, false))
        OR (r.audit_rule_id = 'check_cust_07' AND coalesce(f.income_level NOT IN (1, 2, 3, 4, 5), false))
        OR (r.audit_rule_id = 'check_cust_08' AND coalesce(f.customer_id IS NULL OR f.account_status IS NULL OR f.customer_type IS NULL OR f.email IS NULL OR f.dob IS NULL OR f.phone_number IS NULL OR f.address IS NULL OR f.created_time IS NULL, false))
        OR (r.audit_rule_id = 'check_cust_09' AND coalesce(split_part(f.address, '|', 2) = '' OR split_part(f.address, '|', 3) = '' OR split_part(f.address, '|', 4) = '' OR split_part(f.address, '|', 5) = '', false))
        OR (r.audit_rule_id = 'check_cust_10' AND coalesce(f.customer_occupation_category NOT IN ('Retired', 'Job', 'Business', 'Social', 'Student'), false))))
),
claims AS (
    SELECT email, customer_id, min(batch_id) AS batch_id
    FROM (SELECT email, customer_id, batch_id FROM accepted UNION ALL SELECT email, customer_id, 0 FROM dim_customer)
    WHERE email IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT a.batch_id, a.customer_id, a.email, arg_min(b.customer_id, (b.batch_id, b.customer_id)) AS holder_id,
       min(b.batch_id) AS holder_batch, count(*) AS earlier_holders
FROM claims a JOIN claims b ON b.email = a.email AND b.customer_id <> a.customer_id AND b.batch_id < a.batch_id
GROUP BY a.batch_id, a.customer_id, a.email
