-- The mean percentage error by retailer and month.
SELECT retailer_id, month, count(*) AS forecasts, avg(ape_445) AS mape_445, avg(ape_448) AS mape_448
FROM ${technical_metrics}
GROUP BY ALL
