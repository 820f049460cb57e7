-- MD5 of the twelve tracked values run together, in UUID form; NULL when any value is NULL.
SELECT src_seq, batch_id, customer_id,
       regexp_replace(md5(customer_id || CAST(account_status AS VARCHAR) || customer_type || name || gender || email
                          || strftime(dob, '%Y-%m-%d') || phone_number || split_part(address, '|', 2)
                          || split_part(address, '|', 3) || split_part(address, '|', 4) || split_part(address, '|', 5)),
                      '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS hash_key_dim_customer
FROM customer_load
