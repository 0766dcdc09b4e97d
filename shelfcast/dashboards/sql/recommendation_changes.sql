-- The stock recommendations that differ before and after the sales load.
WITH loaded AS (WITH retail_sales AS ${sales_load} SELECT * FROM ${category_stock})
SELECT retailer_id, month, state, category,
    given.recommendation AS recommendation_before, loaded.recommendation AS recommendation_after,
    given.sales AS sales_before, loaded.sales AS sales_after,
    sales_before <> sales_after AS sales_revised
FROM ${category_stock} given JOIN loaded USING (retailer_id, month, state, category)
WHERE recommendation_before <> recommendation_after
