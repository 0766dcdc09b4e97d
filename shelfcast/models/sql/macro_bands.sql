-- The band of every indicator in every month.
SELECT month, indicator, value,
    CASE indicator
        WHEN 'consumer_confidence' THEN CASE
            WHEN value > 100 THEN 'Positive'
            WHEN value < 100 THEN 'Negative'
        END
        WHEN 'unemployment_rate' THEN CASE
            WHEN value > 10 THEN 'High'
            WHEN value >= 5 THEN 'Moderate'
            WHEN value < 5 THEN 'Low'
        END
        WHEN 'inflation_rate' THEN CASE
            WHEN value > 5 THEN 'High'
            WHEN value >= 3 THEN 'Moderate'
            WHEN value >= 0 THEN 'Low'
        END
        WHEN 'gdp_growth_rate' THEN CASE
            WHEN value > 2 THEN 'Strong'
            WHEN value >= 0 THEN 'Moderate'
            WHEN value < 0 THEN 'Contraction'
        END
        WHEN 'federal_funds_rate' THEN CASE
            WHEN value > 5 THEN 'High'
            WHEN value >= 2 THEN 'Moderate'
            WHEN value >= 0 THEN 'Low'
        END
        WHEN 'retail_sales' THEN CASE
            WHEN value > 5 THEN 'Strong'
            WHEN value >= 0 THEN 'Moderate'
            WHEN value < 0 THEN 'Decline'
        END
    END AS band
FROM macro_indicators
UNPIVOT INCLUDE NULLS (value FOR indicator IN (
    consumer_confidence, unemployment_rate, inflation_rate,
    gdp_growth_rate, federal_funds_rate, retail_sales
))
