-- Twelve seasonal factors per series and category, from ratios to the centered yearly mean.
WITH sold AS (SELECT * FROM ${category_sales} WHERE sales > 0), ratios AS (
    SELECT retailer_id, state, category, this.month,
        this.sales / sum(near.sales
            / if(abs(date_diff('month', near.month, this.month)) = 6, 24, 12))
            AS ratio
    FROM sold this JOIN sold near USING (retailer_id, state, category)
    WHERE abs(date_diff('month', near.month, this.month)) <= 6
    GROUP BY retailer_id, state, category, this.month, this.sales
    HAVING count(*) = 13
)
SELECT retailer_id, state, category, month(month)::INT AS month_number, count(*) AS ratios,
    median(ratio) / avg(median(ratio)) OVER profile AS seasonal_factor
FROM ratios
GROUP BY retailer_id, state, category, month_number
WINDOW profile AS (PARTITION BY retailer_id, state, category)
QUALIFY count(*) OVER profile = 12
