-- The columns of the stock plan that depend on sales alone.
SELECT retailer_id, month, state,
    category_445_sales, avg_monthly_445_sales, std_monthly_445_sales,
    category_448_sales, avg_monthly_448_sales, std_monthly_448_sales,
    safety_stock_445, safety_stock_448
FROM ${inventory_mart}
