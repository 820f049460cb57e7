-- Each sales line with the UUID-shaped MD5 of product id and SKU.
SELECT *, regexp_replace(md5(product_id || product_sku), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS hash_key FROM sales_load
