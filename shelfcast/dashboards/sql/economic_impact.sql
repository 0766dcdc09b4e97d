-- Valid sales beside the indicators of their month.
SELECT retailer_id, month, state, COLUMNS('^category_44[58]_sales$'),
    consumer_confidence, unemployment_rate, inflation_rate
FROM ${staged_sales} JOIN ${staged_macro} USING (month)
WHERE data_quality_check = 'Valid'
