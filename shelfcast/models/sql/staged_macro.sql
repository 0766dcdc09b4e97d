-- The indicators, with confidence and unemployment filled from the nearest earlier row.
SELECT this.* REPLACE (
    ifnull(this.consumer_confidence, earlier.consumer_confidence) AS consumer_confidence,
    ifnull(this.unemployment_rate, earlier.unemployment_rate) AS unemployment_rate
)
FROM macro_indicators this ASOF LEFT JOIN macro_indicators earlier ON this.month > earlier.month
