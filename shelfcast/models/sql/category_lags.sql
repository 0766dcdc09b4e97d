-- The lag features of each sales row, one row per category.
SELECT retailer_id, month, state, category, sales,
    lag(sales, 1) OVER series AS prev_month,
    lag(sales, 2) OVER series AS prev_2month,
    lag(sales, 12) OVER series AS prev_year,
    avg(sales) OVER (series ROWS 3 PRECEDING EXCLUDE CURRENT ROW) AS moving_avg_3m,
    (sales - prev_month) / nullif(prev_month, 0) AS growth
FROM ${category_sales}
WINDOW series AS (PARTITION BY retailer_id, state, category ORDER BY month)
