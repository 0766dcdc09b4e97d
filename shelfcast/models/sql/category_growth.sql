-- Growth and seasonality of each valid sales row, one row per category.
SELECT retailer_id, month, state, category, sales, share,
    lag(sales) OVER series AS previous,
    (sales - previous) / nullif(previous, 0) AS growth,
    avg(sales) OVER (series ROWS 2 PRECEDING) AS moving_avg,
    sales / nullif(moving_avg, 0) AS seasonal_index
FROM ${category_sales}
WHERE valid
WINDOW series AS (PARTITION BY retailer_id, state, category ORDER BY month)
