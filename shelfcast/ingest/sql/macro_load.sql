-- The indicator table with each month's last record, keeping the time of its first load.
SELECT * EXCLUDE (payload_id, loaded_at), first_value(r.loaded_at) OVER applied AS loaded_at
FROM (SELECT * FROM macro_indicators UNION ALL BY NAME SELECT * FROM ${macro_records}) r
WINDOW applied AS (PARTITION BY month ORDER BY payload_id IS NOT NULL, last_updated, payload_id)
QUALIFY lead(month) OVER applied IS NULL
