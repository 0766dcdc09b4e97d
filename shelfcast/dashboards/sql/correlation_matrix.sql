-- Pearson's coefficient of every ordered pair of variables over the valid sales rows.
WITH cells AS (
    SELECT retailer_id, month, state, name, value
    FROM (
        SELECT * FROM ${staged_sales} LEFT JOIN ${staged_macro} USING (month)
        WHERE data_quality_check = 'Valid'
    )
    UNPIVOT INCLUDE NULLS (value FOR name IN (
        category_445_sales, category_448_sales, consumer_confidence, unemployment_rate,
        inflation_rate
    ))
)
SELECT x.name AS variable_x, y.name AS variable_y, count(x.value + y.value) AS pairs,
    if(count(DISTINCT x.value + 0 * y.value) > 1 AND count(DISTINCT y.value + 0 * x.value) > 1,
        corr(x.value, y.value), NULL) AS correlation
FROM cells x JOIN cells y USING (retailer_id, month, state)
GROUP BY ALL
