-- Distinct sales lines within each batch.
SELECT DISTINCT * FROM sales_load
