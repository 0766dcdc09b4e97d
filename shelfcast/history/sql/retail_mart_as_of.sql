-- The versions of the retail mart that hold at each of three times.
SELECT * EXCLUDE (updated_at, valid_to)
FROM (
    VALUES (TIMESTAMP '2025-02-01'), (TIMESTAMP '2025-03-15 12:00:00'), (TIMESTAMP '2025-05-06')
) moments (as_of)
JOIN ${retail_mart_snapshot} ON valid_from <= as_of AND (valid_to IS NULL OR valid_to > as_of)
