-- The sales table with the last record of each row in its place.
SELECT * EXCLUDE (payload_id)
FROM (SELECT * FROM retail_sales UNION ALL BY NAME SELECT * FROM ${sales_records})
QUALIFY row_number() OVER (
    PARTITION BY retailer_id, month, state
    ORDER BY payload_id IS NULL, loaded_at DESC, payload_id DESC
) = 1
