-- Positive sales beside the series' positive sales a year earlier.
WITH sold AS (SELECT * FROM ${category_sales} WHERE sales > 0)
SELECT state, category, later.month, earlier.month AS prior_month, later.sales,
    earlier.sales AS prior
FROM sold later JOIN sold earlier USING (retailer_id, state, category)
WHERE earlier.month + INTERVAL 1 YEAR = later.month
