-- Whether each payload may load, and how many records it brings.
WITH deliveries AS (
    SELECT 'sales' AS feed, payload_id FROM sales_payloads
    UNION ALL SELECT 'macro', payload_id FROM macro_payloads
    UNION ALL SELECT 'weather', payload_id FROM weather_payloads
), records AS (
    SELECT 'sales' AS feed, payload_id FROM ${sales_records}
    UNION ALL SELECT 'macro', payload_id FROM ${macro_records}
    UNION ALL SELECT 'weather', payload_id FROM ${weather_records}
)
SELECT feed, payload_id, count(*) AS deliveries, n IS NOT NULL AS accepted,
    coalesce(n, 0) AS records
FROM deliveries
LEFT JOIN (SELECT feed, payload_id, count(*) AS n FROM records GROUP BY ALL)
    USING (feed, payload_id)
GROUP BY feed, payload_id, n
