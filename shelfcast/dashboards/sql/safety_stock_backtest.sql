-- The service level that base and adjusted safety stock would have given.
SELECT state, category, count(*) AS row_count,
    avg((sales <= usual + safety_stock)::INT) AS service_level,
    avg((sales <= usual + adjusted)::INT) AS adjusted_service_level,
    sum(greatest(sales - (usual + adjusted), 0)) AS unmet_sales,
    adjusted_service_level >= 0.95 AS meets_target
FROM ${category_stock}
WHERE safety_stock IS NOT NULL AND sales >= 0
GROUP BY state, category
