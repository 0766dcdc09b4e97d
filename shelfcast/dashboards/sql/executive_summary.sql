-- Sales, data quality and stock signals by year and state, with subtotals.
SELECT coalesce(year, 'ALL') AS period, coalesce(code, 'ALL') AS state,
    count(*) FILTER (category = '445') AS row_count,
    count(DISTINCT retailer_id) AS retailers,
    count(*) FILTER (category = '445' AND NOT valid) AS invalid_rows,
    sum(if(valid AND category = '445', sales, 0)) AS sales_445,
    sum(if(valid AND category = '448', sales, 0)) AS sales_448,
    count(*) FILTER (recommendation = 'Increase') AS increase_signals,
    count(*) FILTER (recommendation = 'Decrease') AS decrease_signals
FROM (SELECT * EXCLUDE (state), state AS code, strftime(month, '%Y') AS year FROM ${category_stock})
GROUP BY CUBE (year, code)
