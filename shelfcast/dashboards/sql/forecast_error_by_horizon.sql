-- Accuracy and bias by model, horizon and category.
SELECT model, horizon, category, count(*) AS forecasts, avg(ape) AS mape,
    100 * sum(forecast - actual) / sum(actual) AS bias_pct,
    sqrt(avg((forecast - actual) ** 2)) AS rmse
FROM ${forecast_errors}
WHERE ape IS NOT NULL
GROUP BY ALL
