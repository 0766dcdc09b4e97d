-- Two snapshots of the retail mart, the second of which versions only changed rows.
WITH runs AS (
    SELECT *, TIMESTAMP '2025-02-06' AS valid_from FROM ${retail_mart}
    UNION ALL SELECT *, TIMESTAMP '2025-05-06' FROM ${loaded_retail_mart}
), listed AS (
    SELECT *, [temp_category, precipitation_category] AS texts,
        list_value(*COLUMNS('_44[58]|^consumer_|_rate$|^mean_')) AS numbers
    FROM runs
), compared AS (
    SELECT *, lag(texts) OVER versions AS old_texts, lag(numbers) OVER versions AS old_numbers
    FROM listed
    WINDOW versions AS (PARTITION BY retailer_id, month, state ORDER BY valid_from)
)
SELECT * EXCLUDE (texts, numbers, old_texts, old_numbers),
    lead(valid_from) OVER (PARTITION BY retailer_id, month, state ORDER BY valid_from) AS valid_to
FROM compared
WHERE texts IS DISTINCT FROM old_texts OR list_bool_or([
    (pair[1] IS NULL) <> (pair[2] IS NULL)
        OR abs(pair[1] - pair[2]) > 1e-12 * greatest(abs(pair[1]), abs(pair[2]))
    FOR pair IN list_zip(numbers, old_numbers)
])
