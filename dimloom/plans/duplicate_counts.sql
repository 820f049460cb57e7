-- Rows removed by within-batch deduplication, per feed and batch.
SELECT 'customer_load' AS table_name, batch_id,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id, account_status, customer_type, name, gender, email, dob, phone_number, address, customer_class, customer_band, credit_score, income_level, customer_occupation_category, created_time, batch_id FROM customer_load) d WHERE d.batch_id IS NOT DISTINCT FROM f.batch_id) AS removed
FROM customer_load f GROUP BY batch_id
UNION ALL
SELECT 'product_load', batch_id,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_id, sku, name, product_description, package_type, product_category, product_size, product_unit_size_desc, package_weight, package_weight_unit, package_color_code, brand_name, price, last_price, status, created_time, batch_id FROM product_load) d WHERE d.batch_id IS NOT DISTINCT FROM f.batch_id)
FROM product_load f GROUP BY batch_id
UNION ALL
SELECT 'sales_load', batch_id,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_load) d WHERE d.batch_id IS NOT DISTINCT FROM f.batch_id)
FROM sales_load f GROUP BY batch_id
