-- Sessions, orders, revenue and ratios per (year, quarter, device).
WITH p AS (
    SELECT CAST(year(s.created_at) AS INTEGER) AS yr,
           CAST(quarter(s.created_at) AS INTEGER) AS period,
           s.device_type,
           count(DISTINCT s.website_session_id) AS sessions,
           count(DISTINCT o.order_id) AS orders,
           CAST(sum(o.price_usd) AS DECIMAL(22, 2)) AS revenue
    FROM website_sessions s
    LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
    GROUP BY 1, 2, 3
)
SELECT yr, period, device_type, sessions, orders, revenue,
       CAST(orders AS DOUBLE) / NULLIF(sessions, 0) AS conv_rate,
       CAST(revenue AS DOUBLE) / NULLIF(orders, 0) AS revenue_per_order,
       CAST(revenue AS DOUBLE) / NULLIF(sessions, 0) AS revenue_per_session
FROM p
ORDER BY 1, 2, 3
