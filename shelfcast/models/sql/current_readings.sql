-- The readings that no correction replaced and that have a state, with -9999 as null.
SELECT station_id, state, date_trunc('month', observed_at)::DATE AS month,
    nullif(COLUMNS('^(temperature|pressure|humidity|wind|precipitation|clouds|sunshine_hours)$'),
    -9999)
        AS "\1"
FROM weather_readings
QUALIFY state IS NOT NULL AND row_number() OVER (
    PARTITION BY station_id, observed_at ORDER BY received_at DESC, reading_id DESC
) = 1
