-- Every sales row with its validity label.
SELECT *,
    if(least(category_445_sales, category_448_sales) < 0, 'Invalid negative sales',
        if(greatest(category_445_share, category_448_share) > 1, 'Invalid share > 1', 'Valid')
    ) AS data_quality_check
FROM retail_sales
