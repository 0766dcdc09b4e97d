-- The stock plan of both categories side by side, with sentiment and climate bands.
WITH stock AS ${category_stock}
SELECT f.retailer_id, f.month, f.state,
    f.sales AS category_445_sales, f.usual AS avg_monthly_445_sales,
    f.spread AS std_monthly_445_sales,
    c.sales AS category_448_sales, c.usual AS avg_monthly_448_sales,
    c.spread AS std_monthly_448_sales,
    f.safety_stock AS safety_stock_445, c.safety_stock AS safety_stock_448,
    consumer_confidence, consumer_sentiment_trend, temp_category, precipitation_category,
    f.adjusted AS adjusted_safety_stock_445, c.adjusted AS adjusted_safety_stock_448,
    f.recommendation AS stock_recommendation_445, c.recommendation AS stock_recommendation_448
FROM stock f
JOIN stock c USING (retailer_id, month, state)
LEFT JOIN ${macro_trends} USING (month)
LEFT JOIN ${staged_weather} climate
    ON (climate.state, climate.month) = (f.state, strftime(f.month, '%m'))
WHERE f.category = '445' AND c.category = '448'
