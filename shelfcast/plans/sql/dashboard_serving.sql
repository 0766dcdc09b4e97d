-- The three dashboard statements over the sources as the three loads leave them.
WITH retail_sales AS ${sales_load}, macro_indicators AS ${macro_load},
    weather_stats AS ${weather_load}
SELECT 'forecast_mape' AS dashboard, 0::BIGINT AS retailer_id, * FROM ${forecast_mape}
UNION ALL BY NAME
SELECT 'inventory_extract' AS dashboard, * FROM ${inventory_extract}
UNION ALL BY NAME
SELECT 'economic_impact' AS dashboard, * FROM ${economic_impact}
