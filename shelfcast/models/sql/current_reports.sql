-- The soundly keyed business reports that no later one restated.
SELECT *, category_code AS category
FROM business_performance
WHERE month IS NOT NULL AND state IS NOT NULL AND category_code IN ('445', '448')
QUALIFY row_number() OVER (
    PARTITION BY retailer_id, month, state, category_code ORDER BY loaded_at DESC, report_id DESC
) = 1
