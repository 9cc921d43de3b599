-- Conversion of gsearch nonbrand sessions before 2012-05-11, per device.
SELECT s.device_type,
       count(DISTINCT s.website_session_id) AS sessions,
       count(DISTINCT o.order_id) AS orders,
       CAST(count(DISTINCT o.order_id) AS DOUBLE) / NULLIF(count(DISTINCT s.website_session_id), 0) AS cvr
FROM website_sessions s
LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at < TIMESTAMP '2012-05-11 00:00:00'
  AND lower(trim(s.utm_source)) = 'gsearch'
  AND lower(trim(s.utm_campaign)) = 'nonbrand'
GROUP BY 1
