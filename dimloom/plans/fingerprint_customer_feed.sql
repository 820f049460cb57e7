-- Every customer row with its address parts and the NULL-safe fingerprint of the twelve tracked values.
SELECT *,
       split_part(address, '|', 2) AS city, split_part(address, '|', 3) AS state,
       split_part(address, '|', 4) AS country, split_part(address, '|', 5) AS zipcode,
       md5(to_json([customer_id, CAST(account_status AS VARCHAR), customer_type, name, gender, email,
                    strftime(dob, '%Y-%m-%d'), phone_number, split_part(address, '|', 2), split_part(address, '|', 3),
                    split_part(address, '|', 4), split_part(address, '|', 5)])::VARCHAR) AS hash_key_dim_customer
FROM customer_load
