-- The observed weather of each state and calendar month.
SELECT state, month, count(*) AS readings, avg(temperature) AS mean_temp,
    min(temperature) AS min_temp,
    max(temperature) AS max_temp, avg(precipitation) AS mean_daily_precipitation
FROM ${current_readings}
GROUP BY ALL
