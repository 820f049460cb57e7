-- Current row per product and SKU with the latest earlier different price.
WITH unique_rows AS (
    SELECT product_id, sku, name, product_description, package_type, product_category, product_size, product_unit_size_desc, package_weight, package_weight_unit, package_color_code, brand_name, price, last_price, status, created_time, min(src_seq) AS src_seq
    FROM product_load
    GROUP BY ALL
),
accepted AS (
    SELECT f.* FROM unique_rows f
    WHERE NOT EXISTS (SELECT 1 FROM audit_rules r WHERE r.enabled AND r.kind = 'predicate' AND r.table_name = 'product_load'
        AND ((r.audit_rule_id = 'check_prod_01' AND coalesce(f.package_weight_unit NOT IN ('gm', 'kg', 'mg'), false))
        OR (r.audit_rule_id = 'check_prod_02' AND coalesce(f.status NOT IN (0, 1), false))
        OR (r.audit_rule_id = 'check_prod_03' AND coalesce(f.product_id IS NULL OR f.sku IS NULL OR f.name IS NULL OR f.price IS NULL OR f.created_time IS NULL, false))))
),
cur AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY product_id, sku ORDER BY created_time DESC, src_seq DESC) = 1
)
SELECT c.product_id, c.sku, c.name, c.product_description, c.package_type, c.product_category, c.product_size,
       c.product_unit_size_desc, c.package_weight, c.package_weight_unit, c.package_color_code, c.brand_name, c.price,
       coalesce((SELECT a.price FROM accepted a
                 WHERE a.product_id IS NOT DISTINCT FROM c.product_id AND a.sku IS NOT DISTINCT FROM c.sku
                   AND a.price IS DISTINCT FROM c.price
                   AND (a.created_time < c.created_time OR (a.created_time = c.created_time AND a.src_seq < c.src_seq))
                 ORDER BY a.created_time DESC, a.src_seq DESC LIMIT 1), c.last_price) AS last_price,
       c.status, c.created_time, TIMESTAMP '2025-02-01 00:00:00' AS update_time,
       md5(to_json([c.product_id, c.sku, CAST(c.price AS VARCHAR)])::VARCHAR) AS hash_key
FROM cur c
