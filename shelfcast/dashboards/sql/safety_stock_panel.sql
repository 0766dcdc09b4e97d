-- Each series' latest safety stock beside the last stock reported by then.
WITH latest AS (
    SELECT * FROM ${category_stock}
    QUALIFY month = max(month) OVER (PARTITION BY retailer_id, state)
), stock AS (SELECT * FROM ${current_reports} WHERE inventory_value IS NOT NULL)
SELECT retailer_id, state, category, latest.month, safety_stock, adjusted AS adjusted_safety_stock,
    stock.month AS stock_month, inventory_value AS current_stock
FROM latest ASOF LEFT JOIN stock USING (retailer_id, state, category, month)
