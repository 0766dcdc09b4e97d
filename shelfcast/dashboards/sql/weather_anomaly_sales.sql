-- Departures from normal temperature beside like-for-like growth.
WITH observed AS (
    SELECT state, month, avg(temperature) AS observed_temp
    FROM ${current_readings} WHERE temperature IS NOT NULL GROUP BY ALL
), growth AS (
    SELECT state, month,
        sum(sales) FILTER (category = '445') / sum(prior) FILTER (category = '445') - 1
            AS yoy_growth_445,
        sum(sales) FILTER (category = '448') / sum(prior) FILTER (category = '448') - 1
            AS yoy_growth_448
    FROM ${yearly_pairs} GROUP BY ALL
)
SELECT observed.*, observed_temp - mean_temp AS temp_anomaly, yoy_growth_445, yoy_growth_448
FROM observed
LEFT JOIN growth USING (state, month)
LEFT JOIN weather_stats climate
    ON (climate.state, climate.month) = (observed.state, strftime(observed.month, '%m'))
