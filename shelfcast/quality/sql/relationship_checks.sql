-- Child rows without a parent row. Keys are compared as lists of text.
WITH children AS (
    SELECT 'retail_sales' AS child, 'macro_indicators' AS parent, [month::VARCHAR] AS key
    FROM retail_sales
    UNION ALL SELECT 'retail_sales', 'weather_stats', [state, strftime(month, '%m')]
    FROM retail_sales
    UNION ALL SELECT 'business_performance', 'retail_sales', [retailer_id::VARCHAR, month::VARCHAR,
        state]
    FROM business_performance
    UNION ALL SELECT 'forecast_log', 'retail_sales', [retailer_id::VARCHAR, month::VARCHAR, state]
    FROM forecast_log
), parents AS (
    SELECT 'macro_indicators' AS parent, [month::VARCHAR] AS key FROM macro_indicators
    UNION SELECT 'weather_stats', [state, month] FROM weather_stats
    UNION SELECT 'retail_sales', [retailer_id::VARCHAR, month::VARCHAR, state] FROM retail_sales
), judged AS (
    SELECT child, parent, key, list_count(key) = len(key) AS checked,
        checked AND parents.key IS NULL AS orphan
    FROM children LEFT JOIN parents USING (parent, key)
), pairs (child, parent) AS (
    VALUES ('retail_sales', 'macro_indicators'), ('retail_sales', 'weather_stats'),
        ('business_performance', 'retail_sales'), ('forecast_log', 'retail_sales')
)
SELECT child, parent, count(*) FILTER (NOT checked) AS null_key_rows,
    count(*) FILTER (checked) AS checked_rows, count(*) FILTER (orphan) AS orphan_rows,
    count(DISTINCT key) FILTER (orphan) AS orphan_keys,
    if(orphan_rows = 0, 'pass', 'fail') AS status
FROM pairs LEFT JOIN judged USING (child, parent)
GROUP BY child, parent
