-- Each retailer's share and rank in a market.
SELECT month, state, category, retailer_id, sales,
    count(*) OVER market AS retailers,
    sales / sum(sales) OVER market AS market_share,
    rank() OVER (market ORDER BY sales DESC) AS market_rank
FROM ${category_sales}
WHERE valid AND sales > 0
WINDOW market AS (PARTITION BY month, state, category)
