-- What each series should order on 2025-01-01.
WITH series AS (
    SELECT retailer_id, state, category AS category_code, max(month) >= '2024-11-01' AS is_active,
        (list(sales ORDER BY month DESC) FILTER (valid))[:12] AS history
    FROM ${category_sales}
    WHERE month < '2025-01-01'
    GROUP BY ALL
), terms AS (
    SELECT retailer_id, state, category_code, last(lead_days ORDER BY valid_from, term_id) AS agreed
    FROM lead_times
    WHERE lead_days > 0 AND valid_from <= '2025-01-01'
    GROUP BY ALL
), stocks AS (
    SELECT retailer_id, state, category_code, max(month) AS stock_month,
        arg_max(inventory_value, month) AS stock
    FROM ${current_reports}
    WHERE inventory_value >= 0 AND month IN ('2024-11-01', '2024-12-01')
    GROUP BY ALL
), targets AS (
    SELECT *, list_avg(history) AS demand,
        1.96 * list_stddev_samp(history) * CASE (
            SELECT consumer_sentiment_trend FROM ${macro_trends} WHERE month = '2024-12-01'
        ) WHEN 'Improving' THEN 1.1 WHEN 'Declining' THEN 0.9 ELSE 1 END AS safety_stock,
        coalesce(agreed, 30) AS lead_days
    FROM series
    LEFT JOIN terms USING (retailer_id, state, category_code)
    LEFT JOIN stocks USING (retailer_id, state, category_code)
), positions AS (
    SELECT *, demand * (1 + lead_days / 30) + safety_stock AS target, (
        SELECT coalesce(sum(order_value), 0) FROM (SELECT DISTINCT * FROM purchase_orders) o
        WHERE o.retailer_id = t.retailer_id AND o.state = t.state
            AND o.category_code = t.category_code AND order_value > 0
            AND DATE '2025-01-01' - ordered_on BETWEEN 1 AND t.lead_days + 60
            AND (received_on IS NULL OR received_on >= '2025-01-01')
            AND (cancelled_on IS NULL OR cancelled_on >= '2025-01-01')
    ) AS open_orders
    FROM targets t
)
SELECT retailer_id, state, category_code, DATE '2025-01-01' AS month, demand, safety_stock,
    lead_days, target, stock_month, stock, open_orders,
    CASE WHEN is_active AND target + stock IS NOT NULL
        THEN greatest(target - stock - open_orders, 0)
    END AS order_value,
    CASE
        WHEN NOT is_active THEN 'ended'
        WHEN target IS NULL THEN 'short history'
        WHEN stock IS NULL THEN 'no usable report'
        WHEN order_value > 0 THEN 'ordered'
        ELSE 'covered'
    END AS status
FROM positions
