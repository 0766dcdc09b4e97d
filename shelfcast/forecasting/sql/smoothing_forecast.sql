-- Exponential smoothing of each series with the best of nine weights.
WITH RECURSIVE histories AS (
    SELECT retailer_id, state, category, list(sales ORDER BY month) AS history,
        max(month) AS last_month
    FROM ${category_sales}
    WHERE sales > 0
    GROUP BY ALL
    HAVING count(*) >= 3
), steps AS (
    SELECT *, unnest(range(1, 10)) / 10 AS alpha, 1 AS done, history[1] AS level,
        0::DOUBLE AS squares
    FROM histories
    UNION ALL
    SELECT * REPLACE (
        done + 1 AS done,
        level + alpha * (history[done + 1] - level) AS level,
        squares + (history[done + 1] - level) ** 2 AS squares
    )
    FROM steps
    WHERE done < len(history)
)
SELECT retailer_id, state, category, len(history) AS points, last_month, alpha, level AS forecast,
    sqrt(squares / (points - 1)) AS rmse
FROM steps
WHERE done = len(history)
QUALIFY row_number() OVER (PARTITION BY retailer_id, state, category ORDER BY squares, alpha) = 1
