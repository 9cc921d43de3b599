-- Sessions and orders per calendar quarter of the session.
SELECT CAST(year(s.created_at) AS INTEGER) AS yr,
       CAST(quarter(s.created_at) AS INTEGER) AS qtr,
       count(DISTINCT s.website_session_id) AS sessions,
       count(DISTINCT o.order_id) AS orders
FROM website_sessions s
LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
GROUP BY 1, 2
ORDER BY 1, 2
