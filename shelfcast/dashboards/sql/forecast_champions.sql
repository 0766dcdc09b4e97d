-- The most accurate model of each series and category.
SELECT retailer_id, state, category, model, avg(ape) AS mape, count(*) AS forecasts,
    count(*) OVER series AS candidates
FROM ${forecast_errors}
WHERE ape IS NOT NULL AND issued_at < month
GROUP BY retailer_id, state, category, model
HAVING count(*) >= 3
WINDOW series AS (PARTITION BY retailer_id, state, category)
QUALIFY row_number() OVER (series ORDER BY round(avg(ape), 10), model) = 1
