-- One row per month and state of every accepted sales payload.
WITH payloads AS (
    SELECT DISTINCT payload_id, retailer_id, fetched_at, try_cast(body AS JSON) AS doc
    FROM sales_payloads
), months AS (
    SELECT payload_id, retailer_id, fetched_at, doc ->> '$.metadata.last_updated' AS updated,
        unnest(map_entries(json_transform(doc -> '$.sales_data', '"MAP(VARCHAR, JSON)"'))) AS m
    FROM payloads
), states AS (
    SELECT *,
        unnest(map_entries(json_transform(m.value -> '$.states', '"MAP(VARCHAR, JSON)"'))) AS s
    FROM months
), faulty AS (
    SELECT payload_id FROM months
    WHERE (regexp_full_match(updated, '\d{4}-\d\d-\d\d') AND try_cast(updated AS DATE) IS NOT NULL
        AND regexp_full_match(m.key, '\d{4}-(0[1-9]|1[0-2])(-01)?')
        AND json_type(m.value, '$.states') = 'OBJECT'
        AND json_type(m.value, '$.national_total.category_445') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND json_type(m.value, '$.national_total.category_448') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    ) IS NOT TRUE
    UNION
    SELECT payload_id FROM states
    WHERE (length(s.key) <= 2
        AND json_type(s.value, '$.category_445.sales_value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND json_type(s.value, '$.category_445.state_share') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND json_type(s.value, '$.category_448.sales_value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND json_type(s.value, '$.category_448.state_share') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    ) IS NOT TRUE
)
SELECT retailer_id, try_cast(m.key[1:7] || '-01' AS DATE) AS month, s.key AS state,
    try_cast(s.value ->> '$.category_445.sales_value' AS DOUBLE) AS category_445_sales,
    try_cast(s.value ->> '$.category_445.state_share' AS DOUBLE) AS category_445_share,
    try_cast(s.value ->> '$.category_448.sales_value' AS DOUBLE) AS category_448_sales,
    try_cast(s.value ->> '$.category_448.state_share' AS DOUBLE) AS category_448_share,
    try_cast(m.value ->> '$.national_total.category_445' AS DOUBLE) AS national_445_total,
    try_cast(m.value ->> '$.national_total.category_448' AS DOUBLE) AS national_448_total,
    try_cast(updated AS TIMESTAMP) AS last_updated, fetched_at AS loaded_at, payload_id
FROM states ANTI JOIN faulty USING (payload_id)
