-- Growth and seasonality of both categories side by side.
WITH metrics AS ${category_growth}
SELECT retailer_id, month, state,
    f.sales AS category_445_sales, f.share AS category_445_share,
    f.previous AS prev_month_445_sales,
    c.sales AS category_448_sales, c.share AS category_448_share,
    c.previous AS prev_month_448_sales,
    f.growth AS mom_growth_445, c.growth AS mom_growth_448,
    f.moving_avg AS moving_avg_445_3m, c.moving_avg AS moving_avg_448_3m,
    f.seasonal_index AS seasonal_index_445, c.seasonal_index AS seasonal_index_448
FROM metrics f JOIN metrics c USING (retailer_id, month, state)
WHERE f.category = '445' AND c.category = '448'
