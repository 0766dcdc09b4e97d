-- One row per list entry and month of every accepted climate payload.
WITH payloads AS (
    SELECT DISTINCT payload_id, fetched_at,
        json_transform(try_cast(body AS JSON) -> '$.weather_data', '["JSON"]') AS listed
    FROM weather_payloads
), entries AS (
    SELECT payload_id, fetched_at, unnest(listed) AS e, generate_subscripts(listed, 1) AS entry
    FROM payloads
), months AS (
    SELECT *,
        unnest(map_entries(json_transform(e -> '$.monthly_weather', '"MAP(VARCHAR, JSON)"'))) AS m
    FROM entries
), cells AS (
    SELECT payload_id, m, unnest(['temp.mean', 'pressure.mean', 'humidity.mean', 'wind.mean',
        'precipitation.mean', 'clouds.mean', 'sunshine_hours_total']) AS measure
    FROM months
), faulty AS (
    SELECT payload_id FROM entries
    WHERE (json_type(e, '$.monthly_weather') = 'OBJECT' AND json_type(e, '$.state_name') = 'VARCHAR'
        AND length(e ->> '$.state_name') <= 2) IS NOT TRUE
    UNION
    SELECT payload_id FROM cells
    WHERE (regexp_full_match(m.key, '0?[1-9]|1[0-2]')
        AND json_type(m.value, '$.' || measure) IN ('DOUBLE', 'BIGINT', 'UBIGINT')) IS NOT TRUE
)
SELECT e ->> '$.state_name' AS state, lpad(m.key, 2, '0') AS month,
    try_cast(m.value ->> '$.temp.mean' AS DOUBLE) AS mean_temp,
    try_cast(m.value ->> '$.pressure.mean' AS DOUBLE) AS mean_pressure,
    try_cast(m.value ->> '$.humidity.mean' AS DOUBLE) AS mean_humidity,
    try_cast(m.value ->> '$.wind.mean' AS DOUBLE) AS mean_wind,
    try_cast(m.value ->> '$.precipitation.mean' AS DOUBLE) AS mean_precipitation,
    try_cast(m.value ->> '$.clouds.mean' AS DOUBLE) AS mean_clouds,
    try_cast(m.value ->> '$.sunshine_hours_total' AS DOUBLE) AS sunshine_hours_total,
    fetched_at AS loaded_at, payload_id, entry
FROM months ANTI JOIN faulty USING (payload_id)
