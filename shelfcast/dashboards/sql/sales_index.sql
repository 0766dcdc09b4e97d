-- Each retailer's sales, with its first positive month as 100.
WITH totals AS (
    SELECT retailer_id, month, sum(sales) AS total_sales
    FROM ${category_sales} WHERE valid GROUP BY ALL
), bases AS (
    SELECT retailer_id, arg_min(total_sales, month) AS base
    FROM totals WHERE total_sales > 0 GROUP BY ALL
)
SELECT retailer_id, month, total_sales, 100 * total_sales / base AS sales_index,
    consumer_confidence, unemployment_rate
FROM totals LEFT JOIN bases USING (retailer_id) LEFT JOIN ${staged_macro} USING (month)
