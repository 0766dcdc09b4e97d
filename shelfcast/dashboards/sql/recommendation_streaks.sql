-- Runs of at least two calendar months with the same advice to change the stock.
WITH marked AS (
    SELECT *, lead(month) OVER series IS NULL AS is_last,
        (lag(recommendation) OVER series = recommendation
            AND lag(month) OVER series + INTERVAL 1 MONTH = month) IS NOT TRUE AS starts
    FROM ${category_stock}
    WINDOW series AS (PARTITION BY retailer_id, state, category ORDER BY month)
), runs AS (
    SELECT *, max(month) FILTER (starts)
        OVER (PARTITION BY retailer_id, state, category ORDER BY month) AS start_month
    FROM marked
)
SELECT retailer_id, state, category, start_month, max(month) AS end_month, recommendation,
    count(*) AS months, sum(sales) AS total_sales, bool_or(is_last) AS ongoing
FROM runs
WHERE recommendation <> 'Maintain'
GROUP BY ALL
HAVING count(*) >= 2
