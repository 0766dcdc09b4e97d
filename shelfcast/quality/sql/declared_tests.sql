-- The failing rows of each declared test.
WITH weather AS ${staged_weather}, plan AS ${inventory_mart}, nulls AS (
    SELECT 'retail_sales' AS subject, unnest(['month', 'state']) AS column_name,
        count(*) - unnest([count(month), count(state)]) AS failures
    FROM retail_sales
    UNION ALL
    SELECT 'macro_indicators', 'month', count(*) - count(month) FROM macro_indicators
    UNION ALL
    SELECT 'weather_stats', unnest(['state', 'month', 'mean_temp']),
        count(*) - unnest([count(state), count(month), count(mean_temp)])
    FROM weather_stats
    UNION ALL
    SELECT 'business_performance', unnest(['month', 'state']),
        count(*) - unnest([count(month), count(state)])
    FROM business_performance
    UNION ALL
    SELECT 'staged_sales',
        unnest(['month', 'state', 'category_445_sales', 'category_448_sales',
            'category_445_share', 'category_448_share']),
        count(*) - unnest([count(month), count(state), count(category_445_sales),
            count(category_448_sales), count(category_445_share), count(category_448_share)])
    FROM ${staged_sales}
    UNION ALL
    SELECT 'staged_weather', unnest(['state', 'month', 'mean_temp', 'mean_precipitation']),
        count(*) - unnest([count(state), count(month), count(mean_temp), count(mean_precipitation)])
    FROM weather
    UNION ALL
    SELECT 'retail_metrics', unnest(['month', 'state', 'category_445_sales', 'category_448_sales']),
        count(*) - unnest([count(month), count(state), count(category_445_sales),
            count(category_448_sales)])
    FROM ${retail_metrics}
    UNION ALL
    SELECT 'retail_mart', unnest(['state', 'category_445_sales', 'category_448_sales']),
        count(*) - unnest([count(state), count(category_445_sales), count(category_448_sales)])
    FROM ${retail_mart}
    UNION ALL
    SELECT 'inventory_mart', unnest(['month', 'state']),
        count(*) - unnest([count(month), count(state)])
    FROM plan
    UNION ALL
    SELECT 'forecast_features', unnest(['month', 'state', 'target_445', 'target_448']),
        count(*) - unnest([count(month), count(state), count(target_445), count(target_448)])
    FROM ${forecast_features}
), unlisted AS (
    SELECT 'staged_weather' AS subject, unnest(['month', 'temp_category']) AS column_name,
        unnest([
            count(*) FILTER (NOT regexp_full_match(month, '[1-9]|1[0-2]')),
            count(*) FILTER (temp_category NOT IN ('Cold', 'Mild', 'Hot'))
        ]) AS failures
    FROM weather
    UNION ALL
    SELECT 'inventory_mart', unnest(['stock_recommendation_445', 'stock_recommendation_448']),
        unnest([
            count(*) FILTER (stock_recommendation_445 NOT IN ('Increase', 'Decrease', 'Maintain')),
            count(*) FILTER (stock_recommendation_448 NOT IN ('Increase', 'Decrease', 'Maintain'))
        ])
    FROM plan
)
SELECT subject, column_name, test, failures, if(failures = 0, 'pass', 'fail') AS status
FROM (SELECT *, 'not_null' AS test FROM nulls UNION ALL SELECT *, 'accepted_values' FROM unlisted)
