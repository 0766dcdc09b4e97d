-- The last timely forecasts of each retailer against its sales.
WITH issued AS (
    SELECT *, unnest(['445', '448']) AS category,
        unnest([forecast_445_sales, forecast_448_sales]) AS forecast
    FROM forecast_log
    WHERE issued_at < month AND state IS NOT NULL
), chosen AS (
    SELECT * FROM issued
    WHERE forecast IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY retailer_id, month, state, category ORDER BY issued_at DESC, forecast_id DESC
    ) = 1
)
SELECT retailer_id, month, category, count(*) AS states, sum(forecast) AS forecast_sales,
    count(sales) AS matched_states,
    sum(forecast) FILTER (sales IS NOT NULL) AS matched_forecast_sales,
    sum(sales) AS actual_sales
FROM chosen LEFT JOIN ${category_sales} USING (retailer_id, month, state, category)
GROUP BY ALL
