-- Every version of every sales row.
WITH seen AS (
    SELECT *, list_value(*COLUMNS('_44[58]_')) AS measures
    FROM (SELECT * FROM retail_sales UNION ALL BY NAME SELECT * FROM ${sales_records})
), changes AS (
    SELECT *, row_number() OVER applied AS place FROM seen
    WINDOW applied AS (
        PARTITION BY retailer_id, month, state
        ORDER BY payload_id IS NOT NULL, loaded_at, payload_id
    )
    QUALIFY measures IS DISTINCT FROM lag(measures) OVER applied
)
SELECT retailer_id, month, state, (row_number() OVER versions)::INT AS version, COLUMNS('_44[58]_'),
    loaded_at AS valid_from, lead(loaded_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY retailer_id, month, state ORDER BY place)
