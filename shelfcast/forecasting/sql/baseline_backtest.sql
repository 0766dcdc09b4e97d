-- The error of three naive forecasts by year and category.
WITH forecasts AS (
    SELECT year(month)::INT AS year, category, sales,
        unnest(['prev_month', 'prev_year', 'moving_avg_3m']) AS method,
        abs(sales - unnest([prev_month, prev_year, moving_avg_3m])) AS miss
    FROM ${category_lags}
    WHERE prev_year IS NOT NULL AND sales > 0
)
SELECT year, category, method, count(*) AS scored, 100 * avg(miss / sales) AS mape,
    100 * sum(miss) / sum(sales) AS wape, mape < 15 AS meets_target
FROM forecasts
GROUP BY year, category, method
