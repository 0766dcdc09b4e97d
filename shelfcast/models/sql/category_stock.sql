-- Usual demand, safety stock and advice for each sales row, one row per category.
WITH histories AS (
    SELECT *, list(sales) OVER (
        PARTITION BY retailer_id, state, category
        ORDER BY month ROWS 12 PRECEDING EXCLUDE CURRENT ROW
    ) AS history
    FROM ${category_sales}
)
SELECT retailer_id, month, state, category, valid, sales,
    list_stddev_samp(history) AS spread,
    if(spread = 0, history[1], list_avg(history)) AS usual,
    spread * 1.96 AS safety_stock,
    safety_stock * ifnull(MAP {'Improving': 1.1, 'Declining': 0.9}[consumer_sentiment_trend], 1)
        AS adjusted,
    if(abs(sales - usual) > safety_stock, if(sales > usual, 'Increase', 'Decrease'), 'Maintain')
        AS recommendation
FROM histories LEFT JOIN ${macro_trends} USING (month)
