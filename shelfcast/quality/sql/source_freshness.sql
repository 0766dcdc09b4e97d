-- The age of each source at the three default check times.
WITH loads AS (
    SELECT 'retail_sales' AS source, max(loaded_at) AS last_loaded_at, 24 AS warn_at, 48 AS error_at
    FROM retail_sales
    UNION ALL SELECT 'macro_indicators', max(loaded_at), 24, 48 FROM macro_indicators
    UNION ALL SELECT 'weather_stats', max(loaded_at), 12, 24 FROM weather_stats
    UNION ALL SELECT 'business_performance', max(loaded_at), 24, 48 FROM business_performance
), checks AS (
    SELECT *,
        unnest(['2025-02-05 09:00:00', '2025-02-06 00:00:00', '2025-02-06 12:00:00'])::TIMESTAMP
            AS checked_at
    FROM loads
)
SELECT source, checked_at, last_loaded_at, epoch(checked_at - last_loaded_at) / 3600 AS age_hours,
    CASE WHEN age_hours <= warn_at THEN 'pass' WHEN age_hours <= error_at THEN 'warn'
        ELSE 'error' END
        AS status,
    (age_hours < 1) IS TRUE AS meets_target
FROM checks
