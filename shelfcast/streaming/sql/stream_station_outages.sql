-- The gaps of more than 24 hours between a station's observation times.
SELECT station_id, observed_at AS last_seen,
    lead(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at) AS next_seen,
    epoch(next_seen - last_seen) / 3600 AS gap_hours
FROM (SELECT DISTINCT station_id, observed_at FROM weather_readings)
QUALIFY gap_hours > 24
