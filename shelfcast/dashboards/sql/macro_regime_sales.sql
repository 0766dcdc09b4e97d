-- The spells of consumer sentiment with the mean sales growth in each.
WITH marked AS (
    SELECT month, consumer_sentiment_trend,
        consumer_sentiment_trend
            IS DISTINCT FROM lag(consumer_sentiment_trend) OVER (ORDER BY month) AS starts
    FROM ${macro_trends}
), spells AS (SELECT *, max(month) FILTER (starts) OVER (ORDER BY month) AS start_month FROM marked)
SELECT start_month, max(month) AS end_month, consumer_sentiment_trend,
    count(DISTINCT month) AS months, count(retailer_id) AS sales_rows,
    avg(mom_growth_445) AS mean_growth_445, avg(mom_growth_448) AS mean_growth_448
FROM spells LEFT JOIN ${retail_metrics} USING (month)
GROUP BY ALL
