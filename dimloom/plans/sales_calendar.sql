-- The calendar over the days from the first to the last sale, both included.
WITH days AS (
    SELECT CAST(d AS DATE) AS d
    FROM (SELECT min(CAST(sales_timestamp AS DATE)) AS lo, max(CAST(sales_timestamp AS DATE)) AS hi FROM sales_load) b,
         range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
       d AS date,
       strftime(d, '%A') AS day_name,
       strftime(d, '%a') AS day_name_short,
       CAST(month(d) AS INTEGER) AS month,
       strftime(d, '%B') AS month_name,
       strftime(d, '%b') AS month_name_short,
       CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(year(d) AS INTEGER) AS year,
       CAST(isodow(d) AS INTEGER) AS day_of_week,
       CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(d - CAST(date_trunc('quarter', d) AS DATE) + 1 AS INTEGER) AS day_of_quarter,
       CAST(dayofyear(d) AS INTEGER) AS day_of_year,
       CAST((day(d) - 1) // 7 + 1 AS INTEGER) AS week_of_month,
       CAST((dayofyear(d) - 1) // 7 + 1 AS INTEGER) AS week_of_year,
       CAST(d - (isodow(d) - 1) * INTERVAL 1 DAY AS DATE) AS first_day_of_week,
       CAST(d + (7 - isodow(d)) * INTERVAL 1 DAY AS DATE) AS last_day_of_week,
       CAST(date_trunc('month', d) AS DATE) AS first_day_of_month,
       last_day(d) AS last_day_of_month,
       CAST(date_trunc('quarter', d) AS DATE) AS first_day_of_quarter,
       CAST(date_trunc('quarter', d) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS last_day_of_quarter,
       CAST(date_trunc('year', d) AS DATE) AS first_day_of_year,
       make_date(year(d), 12, 31) AS last_day_of_year,
       isodow(d) >= 6 AS is_weekend
FROM days
