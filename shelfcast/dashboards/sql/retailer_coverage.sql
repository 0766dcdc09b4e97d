-- The exact numbers of retailers and series by year and state, with subtotals.
SELECT coalesce(year, 'ALL') AS period, coalesce(code, 'ALL') AS state, count(*) AS row_count,
    count(DISTINCT retailer_id) AS retailers, count(DISTINCT (retailer_id, code)) AS series
FROM (SELECT retailer_id, state AS code, strftime(month, '%Y') AS year FROM retail_sales)
GROUP BY CUBE (year, code)
