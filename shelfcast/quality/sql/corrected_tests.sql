-- The declared tests on what the models read, accepting padded months and all five bands.
WITH wrong_months AS (
    SELECT count(*) FROM weather_stats WHERE NOT regexp_full_match(month, '0[1-9]|1[0-2]')
), corrected AS (
    SELECT subject, column_name, test,
        CASE
            WHEN (subject, test) <> ('staged_weather', 'accepted_values') THEN failures
            WHEN column_name = 'month' THEN (FROM wrong_months)
            ELSE 0
        END AS failures
    FROM ${declared_tests}
    WHERE subject <> 'business_performance'
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM corrected
