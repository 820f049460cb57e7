-- Fields 2 to 5 of each packed address.
SELECT src_seq, customer_id,
       split_part(address, '|', 2) AS city, split_part(address, '|', 3) AS state,
       split_part(address, '|', 4) AS country, split_part(address, '|', 5) AS zipcode
FROM customer_load
