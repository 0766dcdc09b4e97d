-- What each accepted climate payload states; of a state listed twice, the later entry.
SELECT * EXCLUDE (entry)
FROM ${weather_records}
QUALIFY entry = max(entry) OVER (PARTITION BY payload_id, state, month)
