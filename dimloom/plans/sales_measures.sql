-- Each sales line with exact value, cost and margin.
SELECT *, CAST(quantity * unit_price AS DECIMAL(9,2)) AS sales_value,
       CAST(quantity * unit_cost AS DECIMAL(9,2)) AS sales_cost,
       CAST(CAST(quantity * unit_price AS DECIMAL(9,2)) - CAST(quantity * unit_cost AS DECIMAL(9,2)) AS DECIMAL(9,2)) AS margin
FROM sales_load
