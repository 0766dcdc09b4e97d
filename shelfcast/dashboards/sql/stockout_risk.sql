-- Each reported stock against expected demand and safety stock.
SELECT retailer_id, month, state, category_code, inventory_value, usual AS expected_demand,
    usual + safety_stock AS required_stock,
    if(inventory_value > required_stock, 0, required_stock - inventory_value) AS shortfall,
    CASE
        WHEN shortfall IS NULL THEN 'Unknown'
        WHEN inventory_value < expected_demand THEN 'High'
        WHEN shortfall > 0 THEN 'Medium'
        ELSE 'Low'
    END AS risk
FROM ${current_reports} LEFT JOIN ${category_stock} USING (retailer_id, month, state, category)
