-- The rules that each business report breaks.
WITH judged AS (
    SELECT report_id, retailer_id,
        abs(total_carrying_cost - (storage_cost + insurance_cost + obsolescence_cost)) > 0.01
            AS cost_sum,
        inventory_value < 0 AS negative_inventory,
        lost_sales_value > total_demand AS loss_above_demand,
        lost_sales_value > 0 AND stockout_events = 0 AS loss_without_stockout,
        decision_made_time < decision_request_time AS decision_order,
        month IS NULL OR state IS NULL OR (category_code IN ('445', '448')) IS NOT TRUE AS bad_key
    FROM business_performance
)
SELECT DISTINCT report_id, rule, retailer_id
FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE (report_id, retailer_id)) INTO NAME rule VALUE broken)
WHERE broken
