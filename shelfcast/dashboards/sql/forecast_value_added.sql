-- Each model's timely forecasts against the same month of the year before.
WITH last_year AS (
    SELECT retailer_id, state, category, (month + INTERVAL 1 YEAR)::DATE AS month, sales AS naive
    FROM ${category_sales}
    WHERE sales > 0
)
SELECT model, category, count(*) AS forecasts, avg(ape) AS mape,
    100 * avg(abs(1 - naive / actual)) AS naive_mape, naive_mape - mape AS value_added
FROM ${forecast_errors} JOIN last_year USING (retailer_id, month, state, category)
WHERE ape IS NOT NULL AND issued_at < month
GROUP BY model, category
