-- Lag, economy, weather, calendar and interaction features of each sales row.
WITH lags AS ${category_lags}, macro AS ${staged_macro}, plain AS (
    SELECT f.retailer_id, f.month, f.state, f.sales AS target_445, c.sales AS target_448,
        f.prev_month AS prev_month_445, f.prev_2month AS prev_2month_445,
        f.prev_year AS prev_year_445,
        f.moving_avg_3m AS moving_avg_3m_445, f.growth AS mom_growth_445,
        c.prev_month AS prev_month_448, c.prev_2month AS prev_2month_448,
        c.prev_year AS prev_year_448,
        c.moving_avg_3m AS moving_avg_3m_448, c.growth AS mom_growth_448,
        (consumer_confidence - (SELECT avg(consumer_confidence) FROM macro))
            / (SELECT nullif(stddev_samp(consumer_confidence), 0) FROM macro)
                AS normalized_confidence,
        (unemployment_rate - (SELECT avg(unemployment_rate) FROM macro))
            / (SELECT nullif(stddev_samp(unemployment_rate), 0) FROM macro)
                AS normalized_unemployment,
        inflation_rate,
        (mean_temp < 0)::INT AS is_freezing,
        (mean_temp BETWEEN 0 AND 15)::INT AS is_cold,
        (mean_temp BETWEEN 15 AND 25)::INT AS is_mild,
        (mean_temp > 25)::INT AS is_hot,
        (mean_precipitation = 0)::INT AS is_dry,
        (mean_precipitation > 50)::INT AS is_heavy_rain,
        month(f.month)::INT AS month_number,
        year(f.month)::INT AS year,
        (month_number IN (12, 1, 2))::INT AS is_winter,
        (month_number IN (6, 7, 8))::INT AS is_summer,
        (month_number IN (11, 12))::INT AS is_holiday_season,
        sin(2 * 3.14159 * month_number / 12) AS month_sin,
        cos(2 * 3.14159 * month_number / 12) AS month_cos
    FROM lags f
    JOIN lags c USING (retailer_id, month, state)
    LEFT JOIN macro USING (month)
    LEFT JOIN weather_stats climate
        ON (climate.state, climate.month) = (f.state, strftime(f.month, '%m'))
        AND year(f.month) IN (SELECT year(month) FROM macro)
    WHERE f.category = '445' AND c.category = '448'
)
SELECT *,
    is_holiday_season * normalized_confidence AS holiday_confidence_interaction,
    is_hot * mom_growth_448 AS hot_weather_clothing_growth,
    is_winter * mom_growth_445 AS winter_food_growth
FROM plain
