-- Each month's sales by customer type as reported in its own month and from all rows.
-- States 1 to 36 hold the rows delivered by then; state 99 holds all rows.
WITH sdedup AS (
    SELECT DISTINCT * FROM sales_load
),
fact AS (
    SELECT f.*, CAST(quantity * unit_price AS DECIMAL(9,2)) AS sales_value,
           CAST(quantity * unit_cost AS DECIMAL(9,2)) AS sales_cost,
           CAST(CAST(quantity * unit_price AS DECIMAL(9,2)) - CAST(quantity * unit_cost AS DECIMAL(9,2)) AS DECIMAL(9,2)) AS margin
    FROM sdedup f
    WHERE NOT EXISTS (SELECT 1 FROM audit_rules r WHERE r.enabled AND r.kind = 'predicate' AND r.table_name = 'sales_load'
        AND ((r.audit_rule_id = 'check_sales_01' AND coalesce(f.sales_date_key IS NULL OR f.customer_id IS NULL, false))))
),
states AS (
    SELECT unnest(range(1, 37)) AS state UNION ALL SELECT 99
),
unique_rows AS (
    SELECT s.state, customer_id, account_status, customer_type, name, gender, email, dob, phone_number, address, customer_class, customer_band, credit_score, income_level, customer_occupation_category, created_time, min(src_seq) AS src_seq
    FROM customer_load c JOIN states s ON c.batch_id <= s.state
    GROUP BY ALL
),
accepted AS (
    SELECT f.*
    FROM unique_rows f
    WHERE f.customer_id IS NOT NULL AND f.created_time IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM audit_rules r WHERE r.enabled AND r.kind = 'predicate' AND r.table_name = 'customer_load'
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
lines AS (
    SELECT row_number() OVER () AS line, s.state, strftime(f.sales_timestamp, '%Y-%m') AS month, f.customer_id, f.sales_timestamp, f.sales_value
    FROM fact f
    JOIN states s ON s.state = 99 OR (f.batch_id <= s.state
        AND strftime(f.sales_timestamp, '%Y-%m') = strftime(DATE '2022-01-01' + to_months(CAST(s.state - 1 AS INTEGER)), '%Y-%m'))
    WHERE f.sales_timestamp >= '2022-01-01' AND f.sales_timestamp < '2025-01-01'
),
typed AS (
    SELECT l.line, l.state, l.month, l.sales_value, arg_max(struct_pack(t := a.customer_type), (a.created_time, a.src_seq)).t AS customer_type
    FROM lines l
    LEFT JOIN accepted a ON a.state = l.state AND a.customer_id = l.customer_id AND a.created_time <= l.sales_timestamp
    GROUP BY ALL
),
sums AS (
    SELECT month, customer_type,
           count(*) FILTER (state < 99) AS reported_lines, count(*) FILTER (state = 99) AS restated_lines,
           sum(sales_value) FILTER (state < 99) AS reported_value, sum(sales_value) FILTER (state = 99) AS restated_value
    FROM typed
    GROUP BY ALL
)
SELECT *, coalesce(restated_value, 0) - coalesce(reported_value, 0) AS value_change
FROM sums
