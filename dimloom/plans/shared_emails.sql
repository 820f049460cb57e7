-- Per batch, emails held by more than one customer key (NULL key counting as one).
WITH cdedup AS (
    SELECT customer_id, account_status, customer_type, name, gender, email, dob, phone_number, address, customer_class, customer_band, credit_score, income_level, customer_occupation_category, created_time, min(src_seq) AS src_seq, batch_id
    FROM customer_load
    GROUP BY ALL
)
SELECT batch_id, email, count(*) AS n_keys
FROM (SELECT DISTINCT batch_id, email, customer_id FROM cdedup WHERE email IS NOT NULL)
GROUP BY batch_id, email
HAVING count(*) > 1
