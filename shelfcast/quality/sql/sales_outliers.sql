-- The positive sales whose modified z-score of logarithms exceeds 3.5.
WITH centered AS (
    SELECT *, median(ln(sales)) OVER series AS middle
    FROM ${category_sales}
    WHERE sales > 0
    WINDOW series AS (PARTITION BY retailer_id, state, category)
    QUALIFY count(*) OVER series >= 12
)
SELECT retailer_id, month, state, category, sales, exp(middle) AS typical_sales,
    0.6745 * (ln(sales) - middle) / nullif(
        median(abs(ln(sales) - middle)) OVER (PARTITION BY retailer_id, state, category), 0
    ) AS score
FROM centered
QUALIFY abs(score) > 3.5
