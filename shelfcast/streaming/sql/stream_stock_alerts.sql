-- The sales that lie outside their safety band.
SELECT retailer_id, month, state, category, sales, usual AS avg_sales, safety_stock, recommendation
FROM ${category_stock}
WHERE recommendation <> 'Maintain'
