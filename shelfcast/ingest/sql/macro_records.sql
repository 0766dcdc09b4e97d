-- One row per month of every accepted indicator payload.
WITH payloads AS (
    SELECT DISTINCT payload_id, fetched_at, try_cast(body AS JSON) AS doc FROM macro_payloads
), months AS (
    SELECT payload_id, fetched_at,
        unnest(map_entries(json_transform(doc, '"MAP(VARCHAR, JSON)"'))) AS m
    FROM payloads
), cells AS (
    SELECT *, unnest(['consumer_confidence', 'unemployment_rate', 'inflation_rate',
        'gdp_growth_rate', 'federal_funds_rate', 'retail_sales']) AS indicator
    FROM months
), faulty AS (
    SELECT payload_id FROM cells
    WHERE NOT regexp_full_match(m.key, '\d{4}-(0[1-9]|1[0-2])(-01)?')
        OR json_type(m.value) IS DISTINCT FROM 'OBJECT'
        OR json_type(m.value, '$.' || indicator || '.value')
            NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
)
SELECT try_cast(m.key[1:7] || '-01' AS DATE) AS month,
    try_cast(m.value ->> '$.consumer_confidence.value' AS DOUBLE) AS consumer_confidence,
    try_cast(m.value ->> '$.unemployment_rate.value' AS DOUBLE) AS unemployment_rate,
    try_cast(m.value ->> '$.inflation_rate.value' AS DOUBLE) AS inflation_rate,
    try_cast(m.value ->> '$.gdp_growth_rate.value' AS DOUBLE) AS gdp_growth_rate,
    try_cast(m.value ->> '$.federal_funds_rate.value' AS DOUBLE) AS federal_funds_rate,
    try_cast(m.value ->> '$.retail_sales.value' AS DOUBLE) AS retail_sales,
    fetched_at AS last_updated, fetched_at AS loaded_at, payload_id
FROM months ANTI JOIN faulty USING (payload_id)
