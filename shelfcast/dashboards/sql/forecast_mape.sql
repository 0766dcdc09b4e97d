-- The mean percentage error by month and state.
SELECT month, state, avg(ape_445) AS mape_445, avg(ape_448) AS mape_448
FROM ${technical_metrics}
GROUP BY ALL
