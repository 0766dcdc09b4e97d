-- The climate of each state and month of the year, from the readings.
WITH readings AS (
    SELECT * EXCLUDE (month), strftime(month, '%m') AS month, year(r.month) AS year
    FROM ${current_readings} r
), levels AS (
    SELECT state, month, count(*) AS readings, count(DISTINCT station_id) AS stations,
        avg(temperature) AS mean_temp, avg(pressure) AS mean_pressure,
        avg(humidity) AS mean_humidity, avg(wind) AS mean_wind, avg(clouds) AS mean_clouds
    FROM readings GROUP BY state, month
), totals AS (
    SELECT state, month, sum(precipitation) AS rain, sum(sunshine_hours) AS sun
    FROM readings GROUP BY state, month, station_id, year
)
SELECT state, month, readings, stations, mean_temp, mean_pressure, mean_humidity, mean_wind,
    avg(rain) AS mean_precipitation, mean_clouds, avg(sun) AS sunshine_hours_total
FROM levels JOIN totals USING (state, month)
GROUP BY ALL
