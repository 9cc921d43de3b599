-- Monthly gsearch nonbrand sessions and orders split by device, before 2012-11-27.
SELECT CAST(year(s.created_at) AS INTEGER) AS yr,
       CAST(month(s.created_at) AS INTEGER) AS mo,
       count(DISTINCT CASE WHEN s.device_type = 'desktop' THEN s.website_session_id END) AS desktop_sessions,
       count(DISTINCT CASE WHEN s.device_type = 'desktop' THEN o.order_id END) AS desktop_orders,
       count(DISTINCT CASE WHEN s.device_type = 'mobile' THEN s.website_session_id END) AS mobile_sessions,
       count(DISTINCT CASE WHEN s.device_type = 'mobile' THEN o.order_id END) AS mobile_orders
FROM website_sessions s
LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at < TIMESTAMP '2012-11-27 00:00:00'
  AND lower(trim(s.utm_source)) = 'gsearch'
  AND lower(trim(s.utm_campaign)) = 'nonbrand'
GROUP BY 1, 2
ORDER BY 1, 2
