-- Customer rows without within-batch repeats, the lowest src_seq kept.
WITH cdedup AS (
    SELECT customer_id, account_status, customer_type, name, gender, email, dob, phone_number, address, customer_class, customer_band, credit_score, income_level, customer_occupation_category, created_time, min(src_seq) AS src_seq, batch_id
    FROM customer_load
    GROUP BY ALL
)
SELECT * FROM cdedup
