-- The retail mart over the sources as the three loads leave them.
WITH retail_sales AS ${sales_load}, macro_indicators AS ${macro_load},
    weather_stats AS ${weather_load}
SELECT * FROM ${retail_mart}
