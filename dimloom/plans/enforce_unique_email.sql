-- Deduplicated customer rows except those holding a shared email.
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
SELECT c.* FROM cdedup c
WHERE NOT EXISTS (SELECT 1 FROM shared s WHERE s.batch_id = c.batch_id AND s.email = c.email)
