-- All tests after the three loads, judged by a lenient and by a strict gate.
WITH retail_sales AS ${sales_load}, macro_indicators AS ${macro_load},
    weather_stats AS ${weather_load},
business_rules (rule) AS (
    VALUES ('cost_sum'), ('negative_inventory'), ('loss_above_demand'), ('loss_without_stockout'),
        ('decision_order'), ('bad_key')
), tests (family, test, failures) AS (
    SELECT 'column', concat_ws('.', subject, column_name, test), failures FROM ${corrected_tests}
    UNION ALL
    SELECT 'unique', table_name, repeated_keys FROM ${unique_key_checks}
    UNION ALL
    SELECT 'relationship', concat_ws('.', child, parent), orphan_rows FROM ${relationship_checks}
    UNION ALL
    SELECT 'range', concat_ws('.', table_name, column_name), too_low + too_high
    FROM ${range_checks}
    UNION ALL
    SELECT 'business', rule, count(report_id)
    FROM business_rules LEFT JOIN ${business_rule_checks} USING (rule)
    GROUP BY rule
), judged AS (
    SELECT gate, family, test, failures,
        CASE
            WHEN failures = 0 THEN 'pass'
            WHEN gate = 'strict' OR family = 'column' THEN 'fail'
            ELSE 'warn'
        END AS status
    FROM (SELECT unnest(['default', 'strict']) AS gate, * FROM tests)
)
SELECT *,
    CASE WHEN bool_or(status = 'fail') OVER (PARTITION BY gate) THEN 0
        ELSE (SELECT count(*) FROM ${retail_metrics})
    END AS snapshot_rows
FROM judged
