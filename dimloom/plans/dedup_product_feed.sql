-- Product rows without within-batch repeats, the lowest src_seq kept.
WITH pdedup AS (
    SELECT product_id, sku, name, product_description, package_type, product_category, product_size, product_unit_size_desc, package_weight, package_weight_unit, package_color_code, brand_name, price, last_price, status, created_time, min(src_seq) AS src_seq, batch_id
    FROM product_load
    GROUP BY ALL
)
SELECT * FROM pdedup
