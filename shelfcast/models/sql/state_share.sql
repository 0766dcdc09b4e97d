-- Each state's share of its retailer's sales, and the audit of the reported share.
SELECT retailer_id, month, state, category, sales,
    sum(sales) OVER (PARTITION BY retailer_id, month, category) AS states_total,
    sales / nullif(states_total, 0) AS computed_share,
    abs(share - sales / nullif(national_total, 0)) > 0.001 AS mismatch
FROM ${category_sales}
