-- The values outside each measure's plausible range.
WITH ranges (table_name, column_name, low, high) AS (
    VALUES
        ('retail_sales', 'category_445_sales', 0, NULL),
        ('retail_sales', 'category_448_sales', 0, NULL),
        ('retail_sales', 'category_445_share', 0, 1),
        ('retail_sales', 'category_448_share', 0, 1),
        ('macro_indicators', 'consumer_confidence', 0, 150),
        ('macro_indicators', 'unemployment_rate', 0, 100),
        ('macro_indicators', 'inflation_rate', -2, 10),
        ('macro_indicators', 'gdp_growth_rate', -10, 10),
        ('macro_indicators', 'federal_funds_rate', 0, 20),
        ('macro_indicators', 'retail_sales', -20, 20),
        ('weather_stats', 'mean_temp', -30, 45),
        ('weather_readings', 'temperature', -30, 45),
        ('weather_stats', 'mean_pressure', 970, 1050),
        ('weather_readings', 'pressure', 970, 1050),
        ('weather_stats', 'mean_humidity', 0, 100),
        ('weather_readings', 'humidity', 0, 100),
        ('weather_stats', 'mean_wind', 0, 30),
        ('weather_readings', 'wind', 0, 30),
        ('weather_stats', 'mean_precipitation', 0, 500),
        ('weather_readings', 'precipitation', 0, 500),
        ('weather_stats', 'mean_clouds', 0, 100),
        ('weather_readings', 'clouds', 0, 100),
        ('weather_stats', 'sunshine_hours_total', 0, 400),
        ('weather_readings', 'sunshine_hours', 0, 400)
), measured AS (
    SELECT 'retail_sales' AS table_name, COLUMNS('^category_') FROM retail_sales
    UNION ALL BY NAME
    SELECT 'macro_indicators' AS table_name, * EXCLUDE (month, last_updated, loaded_at)
    FROM macro_indicators
    UNION ALL BY NAME
    SELECT 'weather_stats' AS table_name, * EXCLUDE (state, month, loaded_at) FROM weather_stats
    UNION ALL BY NAME
    SELECT 'weather_readings' AS table_name,
        * EXCLUDE (reading_id, station_id, state, observed_at, received_at)
    FROM weather_readings
), cells AS (
    UNPIVOT measured ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE value
)
SELECT table_name, column_name, count(value) AS checked, count(*) FILTER (value < low) AS too_low,
    count(*) FILTER (value > high) AS too_high, if(too_low + too_high = 0, 'pass', 'fail') AS status
FROM ranges LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
