-- How late the readings came, by hour of receipt.
WITH lags AS (
    SELECT DISTINCT reading_id, date_trunc('hour', received_at) AS hour_start,
        epoch(received_at - observed_at) / 3600 AS hours
    FROM weather_readings
)
SELECT hour_start, count(*) AS readings, count(*) FILTER (hours < 1) AS within_target,
    count(*) FILTER (hours > 12) AS over_warning, count(*) FILTER (hours > 24) AS over_error,
    max(hours) AS max_lag_hours
FROM lags
GROUP BY ALL
