-- Monthly sessions, orders, conversion and revenue per session for new versus repeat visitors.
WITH g AS (
    SELECT CAST(year(s.created_at) AS INTEGER) AS yr,
           CAST(month(s.created_at) AS INTEGER) AS mo,
           s.is_repeat_session,
           count(DISTINCT s.website_session_id) AS sessions,
           count(DISTINCT o.order_id) AS orders,
           CAST(sum(o.price_usd) AS DECIMAL(22, 2)) AS revenue
    FROM website_sessions s
    LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
    GROUP BY 1, 2, 3
)
SELECT yr, mo, is_repeat_session, sessions, orders,
       CAST(orders AS DOUBLE) / NULLIF(sessions, 0) AS conv_rate,
       revenue,
       CAST(revenue AS DOUBLE) / NULLIF(sessions, 0) AS revenue_per_session
FROM g
ORDER BY 1, 2, 3
