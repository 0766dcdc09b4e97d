-- The climate table with the last record of each row in its place.
SELECT * EXCLUDE (payload_id, entry)
FROM (SELECT * FROM weather_stats UNION ALL BY NAME SELECT * FROM ${weather_records})
QUALIFY row_number() OVER (
    PARTITION BY state, month
    ORDER BY payload_id IS NULL, loaded_at DESC, payload_id DESC, entry DESC
) = 1
