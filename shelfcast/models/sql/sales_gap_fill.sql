-- Every calendar month of each series with the sales of its last valid month.
WITH kept AS (SELECT * FROM ${staged_sales} WHERE data_quality_check = 'Valid'), calendar AS (
    SELECT retailer_id, state,
        unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM kept
    GROUP BY retailer_id, state
)
SELECT retailer_id, calendar.month, state, category_445_sales, category_448_sales,
    kept.month AS source_month, kept.month < calendar.month AS filled
FROM calendar ASOF JOIN kept USING (retailer_id, state, month)
