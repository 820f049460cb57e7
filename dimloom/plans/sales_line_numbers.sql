-- Sales lines numbered in ascending order of all columns, NULLs first.
SELECT row_number() OVER (ORDER BY sales_date_key ASC NULLS FIRST, customer_id ASC NULLS FIRST, product_id ASC NULLS FIRST, product_sku ASC NULLS FIRST, order_id ASC NULLS FIRST, unit_price ASC NULLS FIRST, unit_cost ASC NULLS FIRST, quantity ASC NULLS FIRST, sales_timestamp ASC NULLS FIRST, created_time ASC NULLS FIRST, batch_id ASC NULLS FIRST) AS sales_line_number, *
FROM sales_load
