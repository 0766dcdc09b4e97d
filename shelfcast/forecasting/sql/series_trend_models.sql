-- The log-linear trend of each series and category.
WITH points AS (
    SELECT *, year(month) * 12 + month(month) AS t, ln(sales) AS y
    FROM ${category_sales} WHERE sales > 0
)
SELECT retailer_id, state, category, count(*) AS points, regr_slope(y, t) AS slope,
    exp(12 * slope) - 1 AS annual_growth,
    exp(regr_intercept(y, t) + slope * max(t)) AS trend_sales,
    if(count(DISTINCT sales) > 1, regr_r2(y, t), NULL) AS r_squared
FROM points
GROUP BY retailer_id, state, category
HAVING count(*) >= 24
