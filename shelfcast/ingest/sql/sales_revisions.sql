-- What the sales load adds and revises, per month and category.
WITH loaded AS (
    SELECT retailer_id, month, state, unnest(['445', '448']) AS category,
        unnest([category_445_sales, category_448_sales]) AS new
    FROM ${sales_load}
)
SELECT month, category,
    count(*) FILTER (sales IS NULL) AS added,
    count(*) FILTER (new <> sales) AS revised,
    count(*) FILTER (new = sales) AS unchanged,
    coalesce(sum(sales), 0) AS sales_before,
    sum(new) AS sales_after,
    avg(100 * abs(new - sales) / abs(sales)) FILTER (new <> sales AND sales <> 0)
        AS mean_revision_pct
FROM loaded LEFT JOIN ${category_sales} USING (retailer_id, month, state, category)
GROUP BY month, category
