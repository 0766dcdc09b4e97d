-- Every version of each state's monthly climate.
WITH seen AS (
    SELECT *, list_value(*COLUMNS('^mean_|_total$')) AS measures
    FROM (SELECT * FROM weather_stats UNION ALL BY NAME SELECT * FROM ${weather_records})
    QUALIFY row_number() OVER (PARTITION BY state, month, payload_id ORDER BY entry DESC) = 1
), changes AS (
    SELECT *, row_number() OVER applied AS place FROM seen
    WINDOW applied
        AS (PARTITION BY state, month ORDER BY payload_id IS NOT NULL, loaded_at, payload_id)
    QUALIFY measures IS DISTINCT FROM lag(measures) OVER applied
)
SELECT state, month, (row_number() OVER versions)::INT AS version, COLUMNS('^mean_|_total$'),
    loaded_at AS valid_from, lead(loaded_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY state, month ORDER BY place)
