-- The decisions of the planning mart.
SELECT retailer_id, month, state, COLUMNS('^stock_recommendation_'), COLUMNS('^adjusted_')
FROM ${inventory_mart}
