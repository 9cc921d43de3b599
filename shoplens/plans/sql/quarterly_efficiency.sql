-- Quarterly conversion, revenue per order and revenue per session.
WITH q AS (
    SELECT CAST(year(s.created_at) AS INTEGER) AS yr,
           CAST(quarter(s.created_at) AS INTEGER) AS qtr,
           count(DISTINCT s.website_session_id) AS s,
           count(DISTINCT o.order_id) AS o,
           sum(o.price_usd) AS r
    FROM website_sessions s
    LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
    GROUP BY 1, 2
)
SELECT yr, qtr,
       CAST(o AS DOUBLE) / NULLIF(s, 0) AS session_to_order_conv_rate,
       CAST(r AS DOUBLE) / NULLIF(o, 0) AS revenue_per_order,
       CAST(r AS DOUBLE) / NULLIF(s, 0) AS revenue_per_session
FROM q
ORDER BY 1, 2
