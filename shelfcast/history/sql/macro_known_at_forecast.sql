-- The newest consumer confidence that had been fetched when each forecast was issued.
WITH known AS (
    SELECT DISTINCT loaded_at,
        max(struct_pack(month, loaded_at, payload_id, consumer_confidence))
            OVER (ORDER BY loaded_at) AS best
    FROM ${macro_records}
    WHERE consumer_confidence IS NOT NULL
)
SELECT forecast_id, issued_at, best.month AS known_month,
    best.consumer_confidence AS known_confidence,
    macro_indicators.consumer_confidence AS table_confidence
FROM (SELECT DISTINCT forecast_id, issued_at FROM forecast_log) forecasts
ASOF LEFT JOIN known ON issued_at >= known.loaded_at
LEFT JOIN macro_indicators ON macro_indicators.month = best.month
