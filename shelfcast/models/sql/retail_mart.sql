-- Growth and seasonality beside the economy and the climate.
SELECT retailer_id, sold.month, sold.state, category_445_sales, category_448_sales,
    mom_growth_445, mom_growth_448, seasonal_index_445, seasonal_index_448,
    consumer_confidence, unemployment_rate, inflation_rate,
    mean_temp, mean_precipitation, temp_category, precipitation_category
FROM ${retail_metrics} sold
LEFT JOIN ${staged_macro} USING (month)
LEFT JOIN ${staged_weather} climate
    ON (climate.state, climate.month) = (sold.state, strftime(sold.month, '%m'))
