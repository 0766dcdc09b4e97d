-- The stock plan after the three loads, with the growth that the snapshot holds.
WITH retail_sales AS ${sales_load}, macro_indicators AS ${macro_load},
    weather_stats AS ${weather_load},
snapshot AS (
    SELECT retailer_id, month, state, mom_growth_445, mom_growth_448,
        TIMESTAMP '2025-05-06' AS snapshot_at
    FROM ${retail_metrics}
    WHERE ${failed_corrected_tests} = 0
)
SELECT retailer_id, month, state, category_445_sales, category_448_sales, consumer_sentiment_trend,
    temp_category, adjusted_safety_stock_445, adjusted_safety_stock_448,
    stock_recommendation_445, stock_recommendation_448, mom_growth_445, mom_growth_448, snapshot_at
FROM ${inventory_mart} LEFT JOIN snapshot USING (retailer_id, month, state)
