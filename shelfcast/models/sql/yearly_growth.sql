-- Year-on-year growth and year-to-date sales of the valid rows.
WITH kept AS (SELECT * FROM ${category_sales} WHERE valid), year_before AS (
    SELECT retailer_id, state, category, (month + INTERVAL 1 YEAR)::DATE AS month,
        sales AS prior_year_sales
    FROM kept
)
SELECT retailer_id, month, state, category, sales, prior_year_sales,
    (sales - prior_year_sales) / nullif(prior_year_sales, 0) AS yoy_growth,
    sum(sales) OVER so_far AS ytd_sales,
    (count(*) OVER so_far)::INT AS ytd_months
FROM kept LEFT JOIN year_before USING (retailer_id, state, category, month)
WINDOW so_far AS (PARTITION BY retailer_id, state, category, year(month) ORDER BY month)
