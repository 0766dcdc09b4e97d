-- Payloads, repeats, acceptance and records per feed and month of fetching.
WITH fetches AS (
    SELECT 'sales' AS feed, payload_id, fetched_at FROM sales_payloads
    UNION SELECT 'macro', payload_id, fetched_at FROM macro_payloads
    UNION SELECT 'weather', payload_id, fetched_at FROM weather_payloads
)
SELECT feed, date_trunc('month', fetched_at)::DATE AS month, count(*) AS payloads,
    sum(deliveries - 1)::BIGINT AS repeats, avg(accepted::INT) AS accepted_rate,
    sum(records)::BIGINT AS records
FROM fetches JOIN ${payload_verdicts} USING (feed, payload_id)
GROUP BY ALL
