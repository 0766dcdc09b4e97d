-- Every published version of each month's indicators.
WITH seen AS (
    SELECT *, list_value(*COLUMNS('confidence$|rate$|sales$')) AS measures FROM ${macro_records}
), changes AS (
    SELECT * FROM seen
    QUALIFY measures IS DISTINCT FROM
        lag(measures) OVER (PARTITION BY month ORDER BY loaded_at, payload_id)
)
SELECT month, (row_number() OVER versions)::INT AS version, COLUMNS('confidence$|rate$|sales$'),
    loaded_at AS valid_from, lead(loaded_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY month ORDER BY loaded_at, payload_id)
