-- Yearly turnover and days of stock per series and category.
SELECT retailer_id, state, category_code, year(month)::INT AS year, count(*) AS months,
    sum(sales) AS total_sales, avg(inventory_value) AS mean_inventory,
    12 * avg(sales) / nullif(mean_inventory, 0) AS turnover,
    365 / nullif(turnover, 0) AS days_of_stock
FROM ${current_reports} JOIN ${category_sales} USING (retailer_id, month, state, category)
WHERE inventory_value >= 0 AND sales >= 0
GROUP BY retailer_id, state, category_code, year
