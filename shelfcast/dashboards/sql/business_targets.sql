-- Each retailer's yearly reductions against their targets.
WITH measured AS (
    SELECT retailer_id, month, state, category,
        unnest(['carrying_cost', 'stockouts', 'labor']) AS measure,
        unnest([0.2, 0.5, 0.15])::DOUBLE AS target,
        unnest([total_carrying_cost, stockout_events, labor_hours_actual]) AS value
    FROM ${current_reports}
)
SELECT retailer_id, year(later.month)::INT AS year, measure, count(*) AS pairs,
    sum(earlier.value) AS prior_total, sum(later.value) AS current_total,
    if(prior_total > 0, (prior_total - current_total) / prior_total, NULL) AS reduction,
    (reduction >= target) IS TRUE AS meets_target
FROM measured later JOIN measured earlier USING (retailer_id, state, category, measure, target)
WHERE earlier.month + INTERVAL 1 YEAR = later.month AND earlier.value + later.value IS NOT NULL
GROUP BY retailer_id, year, measure, target
