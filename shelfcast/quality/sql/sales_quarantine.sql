-- The sales rows that fail a test, with a flag for each test.
SELECT retailer_id, month, state, category_445_sales, category_448_sales,
    least(category_445_sales, category_448_sales) < 0 AS negative_sales,
    greatest(category_445_share, category_448_share) > 1 AS share_above_one,
    NOT regexp_full_match(state, '[A-Z]{2}') AS bad_state
FROM retail_sales
WHERE negative_sales OR share_above_one OR bad_state
