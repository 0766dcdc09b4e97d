-- The first and the latest published value of each month and indicator.
WITH published AS (
    SELECT month, indicator, min(loaded_at) AS first_published_at,
        list(value ORDER BY loaded_at, payload_id) AS seen
    FROM (
        UNPIVOT ${macro_records}
        ON COLUMNS('confidence$|rate$|sales$') INTO NAME indicator VALUE value
    )
    GROUP BY ALL
)
SELECT month, indicator, first_published_at, seen[1] AS first_value, seen[-1] AS latest_value,
    list_max(seen) - list_min(seen) AS value_range, seen[-1] - seen[1] AS revision
FROM published
