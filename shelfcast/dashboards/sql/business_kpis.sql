-- Business figures per retailer, month and category. Adding 0 * x nulls a value where x is null.
SELECT retailer_id, month, category_code, count(*) AS reports,
    sum(total_carrying_cost) AS carrying_cost,
    avg((stockout_events > 0)::INT) AS stockout_rate,
    sum(total_carrying_cost + 0 * inventory_value)
        / nullif(sum(inventory_value + 0 * total_carrying_cost), 0) AS carrying_cost_rate,
    sum(lost_sales_value + 0 * total_demand)
        / nullif(sum(total_demand + 0 * lost_sales_value), 0) AS lost_sales_rate,
    sum(labor_hours_planned + 0 * labor_hours_actual)
        / nullif(sum(labor_hours_actual + 0 * labor_hours_planned), 0) AS labor_efficiency,
    avg(epoch(decision_made_time - decision_request_time) / 3600)
        FILTER (decision_made_time >= decision_request_time) AS decision_hours
FROM ${current_reports}
GROUP BY ALL
