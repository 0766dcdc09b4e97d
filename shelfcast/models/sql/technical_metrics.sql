-- Each logged forecast beside its actual sales and its error.
SELECT forecast_id, retailer_id, month, state, model_name, issued_at,
    date_diff('month', issued_at::DATE, month)::INT AS horizon,
    forecast_445_sales, forecast_448_sales,
    category_445_sales AS actual_445_sales, category_448_sales AS actual_448_sales,
    if(actual_445_sales > 0, 100 * abs(1 - forecast_445_sales / actual_445_sales), NULL) AS ape_445,
    if(actual_448_sales > 0, 100 * abs(1 - forecast_448_sales / actual_448_sales), NULL) AS ape_448
FROM (SELECT DISTINCT * FROM forecast_log) JOIN retail_sales USING (retailer_id, month, state)
