-- Repeated and conflicting business keys of each table.
WITH keys AS (
    SELECT 'retail_sales' AS table_name, count(*) AS n, count(DISTINCT t) AS variants
    FROM retail_sales t GROUP BY retailer_id, month, state
    UNION ALL SELECT 'macro_indicators', count(*), count(DISTINCT t)
    FROM macro_indicators t GROUP BY month
    UNION ALL SELECT 'weather_stats', count(*), count(DISTINCT t)
    FROM weather_stats t GROUP BY state, month
    UNION ALL SELECT 'business_performance', count(*), count(DISTINCT t)
    FROM business_performance t GROUP BY retailer_id, month, state, category_code
    UNION ALL SELECT 'forecast_log', count(*), count(DISTINCT t)
    FROM forecast_log t GROUP BY retailer_id, month, state, model_name, issued_at
    UNION ALL SELECT 'weather_readings', count(*), count(DISTINCT t)
    FROM weather_readings t GROUP BY station_id, observed_at
), names AS (
    SELECT unnest(['retail_sales', 'macro_indicators', 'weather_stats', 'business_performance',
        'forecast_log', 'weather_readings']) AS table_name
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS distinct_keys,
    count(*) FILTER (n > 1) AS repeated_keys, count(*) FILTER (variants > 1) AS conflicting_keys,
    if(repeated_keys = 0, 'pass', 'fail') AS status
FROM names LEFT JOIN keys USING (table_name)
GROUP BY table_name
