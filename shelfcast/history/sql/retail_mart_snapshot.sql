-- Two snapshots of the retail mart, each of which versions every row.
WITH first_run AS ${retail_mart}, second_run AS ${loaded_retail_mart}
SELECT first_run.*, TIMESTAMP '2025-02-06' AS updated_at, updated_at AS valid_from,
    if(second_run.state IS NULL, NULL, TIMESTAMP '2025-05-06') AS valid_to
FROM first_run LEFT JOIN second_run USING (retailer_id, month, state)
UNION ALL
SELECT *, TIMESTAMP '2025-05-06', TIMESTAMP '2025-05-06', NULL FROM second_run
