-- The exact distribution of sales by season and category.
SELECT season, category, count(*) AS row_count, min(sales) AS min_sales,
    quantile_cont(sales, 0.25) AS q1, quantile_cont(sales, 0.5) AS median,
    quantile_cont(sales, 0.75) AS q3, max(sales) AS max_sales
FROM ${season_sales}
GROUP BY ALL
