-- The last record of each sales row from 2019 on.
SELECT * EXCLUDE (payload_id), year(month)::INT AS year
FROM ${sales_records}
WHERE year(month) >= 2019
QUALIFY row_number() OVER (
    PARTITION BY retailer_id, month, state ORDER BY loaded_at DESC, payload_id DESC
) = 1
