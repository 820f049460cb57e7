-- Violation counts of the stored customer dimension's constraints.
WITH ordered AS (
    SELECT *, lead(effective_start_date) OVER (PARTITION BY customer_id ORDER BY effective_start_date, src_seq) AS next_start,
              row_number() OVER (PARTITION BY customer_id ORDER BY effective_start_date, src_seq) AS pos,
              count(*) OVER (PARTITION BY customer_id) AS n
    FROM dim_customer
)
SELECT 'not_null' AS check_name, count(*) FILTER (WHERE customer_id IS NULL OR account_status IS NULL OR customer_type IS NULL
      OR email IS NULL OR dob IS NULL OR phone_number IS NULL OR city IS NULL OR state IS NULL OR country IS NULL
      OR zipcode IS NULL OR created_time IS NULL OR update_time IS NULL OR effective_start_date IS NULL
      OR is_active IS NULL OR hash_key IS NULL) AS violations FROM dim_customer
UNION ALL SELECT 'account_status_domain', count(*) FILTER (WHERE account_status NOT IN (0, 1)) FROM dim_customer
UNION ALL SELECT 'customer_type_domain', count(*) FILTER (WHERE customer_type NOT IN ('S', 'P', 'M')) FROM dim_customer
UNION ALL SELECT 'gender_domain', count(*) FILTER (WHERE gender NOT IN ('M', 'F', 'O')) FROM dim_customer
UNION ALL SELECT 'is_active_domain', count(*) FILTER (WHERE is_active NOT IN (0, 1)) FROM dim_customer
UNION ALL SELECT 'version_key', (SELECT count(*) FROM dim_customer) - (SELECT count(*) FROM (SELECT DISTINCT customer_id, effective_start_date FROM dim_customer))
UNION ALL SELECT 'current_count', (SELECT count(*) FROM (SELECT customer_id FROM dim_customer WHERE is_active = 1 GROUP BY customer_id HAVING count(*) > 1))
UNION ALL SELECT 'inactive_without_end', count(*) FILTER (WHERE is_active = 0 AND effective_end_date IS NULL) FROM dim_customer
UNION ALL SELECT 'current_with_end', count(*) FILTER (WHERE is_active = 1 AND effective_end_date IS NOT NULL) FROM dim_customer
UNION ALL SELECT 'end_not_after_start', count(*) FILTER (WHERE effective_end_date <= effective_start_date) FROM dim_customer
UNION ALL SELECT 'overlap', count(*) FILTER (WHERE next_start IS NOT NULL AND (effective_end_date IS NULL OR effective_end_date > next_start)) FROM ordered
