-- One row per matched forecast and category; ape is null where it can't be scored.
SELECT retailer_id, month, state, horizon, issued_at,
    coalesce(nullif(lower(trim(model_name, ' ')), ''), 'unknown') AS model,
    unnest(['445', '448']) AS category,
    unnest([forecast_445_sales, forecast_448_sales]) AS forecast,
    unnest([actual_445_sales, actual_448_sales]) AS actual,
    unnest([ape_445, ape_448]) AS ape
FROM ${technical_metrics}
