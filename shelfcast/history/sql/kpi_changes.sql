-- The figures of the retail mart that differ before and after the loads.
WITH figures AS (
    SELECT is_after, retailer_id, month, state, kpi, value
    FROM (
        SELECT false AS is_after, * FROM ${retail_mart}
        UNION ALL
        SELECT true, * FROM ${loaded_retail_mart}
    ) UNPIVOT INCLUDE NULLS (value FOR kpi IN (
        category_445_sales, category_448_sales, mom_growth_445, mom_growth_448,
        seasonal_index_445, seasonal_index_448
    ))
)
SELECT retailer_id, month, state, kpi,
    CASE WHEN count(*) = 2 THEN 'revised' WHEN max(is_after) THEN 'added' ELSE 'dropped' END
        AS change,
    max(value) FILTER (NOT is_after) AS value_before,
    max(value) FILTER (is_after) AS value_after,
    value_after - value_before AS difference
FROM figures
GROUP BY retailer_id, month, state, kpi
HAVING count(value) = 1 OR abs(difference) > 1e-9
