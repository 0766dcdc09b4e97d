-- The valid sales values with their season.
SELECT state, ['Winter', 'Spring', 'Summer', 'Fall'][month(month) % 12 // 3 + 1] AS season,
    category, sales
FROM ${category_sales}
WHERE valid
