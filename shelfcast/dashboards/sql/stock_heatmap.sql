-- Recommendations by state and category, overall and in the latest month.
SELECT state, category,
    count(*) FILTER (recommendation = 'Increase') AS increase_rows,
    count(*) FILTER (recommendation = 'Decrease') AS decrease_rows,
    count(*) FILTER (recommendation = 'Maintain') AS maintain_rows,
    count(*) FILTER (latest AND recommendation = 'Increase') AS latest_increase,
    count(*) FILTER (latest AND recommendation = 'Decrease') AS latest_decrease,
    count(*) FILTER (latest AND recommendation = 'Maintain') AS latest_maintain
FROM (SELECT *, month = max(month) OVER () AS latest FROM ${category_stock})
GROUP BY ALL
