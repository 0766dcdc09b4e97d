-- Mean sales beside the climate, per state, month of the year and category.
SELECT sold.state, month(sold.month)::INT AS month_number, category, mean_temp, mean_precipitation,
    count(*) AS row_count, avg(sales) AS mean_sales, avg(seasonal_index) AS mean_seasonal_index
FROM ${category_growth} sold
JOIN weather_stats climate
    ON (climate.state, climate.month) = (sold.state, strftime(sold.month, '%m'))
GROUP BY ALL
