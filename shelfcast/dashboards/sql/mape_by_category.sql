-- Each category's mean percentage error against the target.
SELECT category, count(ape) AS forecasts, avg(ape) AS mape, (mape < 15) IS TRUE AS meets_target
FROM (SELECT unnest(['445', '448']) AS category) LEFT JOIN ${forecast_errors} USING (category)
GROUP BY category
