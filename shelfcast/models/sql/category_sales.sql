-- One row per sales row and category.
SELECT retailer_id, month, state, data_quality_check = 'Valid' AS valid,
    unnest(['445', '448']) AS category,
    unnest([category_445_sales, category_448_sales]) AS sales,
    unnest([category_445_share, category_448_share]) AS share,
    unnest([national_445_total, national_448_total]) AS national_total
FROM ${staged_sales}
