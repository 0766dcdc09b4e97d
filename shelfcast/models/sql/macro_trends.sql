-- Means over the last four rows of the economy, and the direction of confidence across them.
WITH recent AS (
    SELECT month, consumer_confidence, unemployment_rate, inflation_rate,
        avg(consumer_confidence) OVER four_rows AS confidence_3m_avg,
        avg(unemployment_rate) OVER four_rows AS unemployment_3m_avg,
        consumer_confidence - lag(consumer_confidence, 3) OVER four_rows AS rise
    FROM ${staged_macro}
    WINDOW four_rows AS (ORDER BY month ROWS 3 PRECEDING)
)
SELECT * EXCLUDE (rise),
    CASE WHEN rise > 0 THEN 'Improving' WHEN rise < 0 THEN 'Declining' ELSE 'Stable' END
        AS consumer_sentiment_trend
FROM recent
