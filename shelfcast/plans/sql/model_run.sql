-- The steps of a model run under each set of tests.
WITH models (step, row_count) AS (
    SELECT 'staged_sales', count(*) FROM ${staged_sales}
    UNION ALL SELECT 'staged_macro', count(*) FROM ${staged_macro}
    UNION ALL SELECT 'staged_weather', count(*) FROM ${staged_weather}
    UNION ALL SELECT 'retail_metrics', count(*) FROM ${retail_metrics}
    UNION ALL SELECT 'inventory_metrics', count(*) FROM ${inventory_metrics}
    UNION ALL SELECT 'macro_trends', count(*) FROM ${macro_trends}
    UNION ALL SELECT 'retail_mart', count(*) FROM ${retail_mart}
    UNION ALL SELECT 'inventory_mart', count(*) FROM ${inventory_mart}
    UNION ALL SELECT 'forecast_features', count(*) FROM ${forecast_features}
), runs (rule_set, failed) AS (
    SELECT 'declared', count(*) FROM ${declared_tests} WHERE status = 'fail'
    UNION ALL SELECT 'corrected', ${failed_corrected_tests}
)
SELECT unnest(['declared', 'corrected']) AS rule_set, step, 'done' AS status, row_count FROM models
UNION ALL
SELECT rule_set, 'tests', if(failed = 0, 'done', 'failed'), failed FROM runs
UNION ALL
SELECT rule_set, 'snapshot', if(failed = 0, 'done', 'skipped'),
    if(failed = 0, (SELECT row_count FROM models WHERE step = 'retail_mart'), 0)
FROM runs
