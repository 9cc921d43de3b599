-- Site-wide monthly sessions, orders and conversion before 2012-11-27.
SELECT CAST(year(s.created_at) AS INTEGER) AS yr,
       CAST(month(s.created_at) AS INTEGER) AS mo,
       count(DISTINCT s.website_session_id) AS sessions,
       count(DISTINCT o.order_id) AS orders,
       CAST(count(DISTINCT o.order_id) AS DOUBLE) / NULLIF(count(DISTINCT s.website_session_id), 0) AS conversion_rate
FROM website_sessions s
LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at < TIMESTAMP '2012-11-27 00:00:00'
GROUP BY 1, 2
ORDER BY 1, 2
