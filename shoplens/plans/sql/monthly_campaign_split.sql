-- Monthly gsearch sessions and orders split by nonbrand and brand campaigns, before 2012-11-27.
SELECT CAST(year(s.created_at) AS INTEGER) AS yr,
       CAST(month(s.created_at) AS INTEGER) AS mo,
       count(DISTINCT CASE WHEN lower(trim(s.utm_campaign)) = 'nonbrand' THEN s.website_session_id END) AS nonbrand_sessions,
       count(DISTINCT CASE WHEN lower(trim(s.utm_campaign)) = 'nonbrand' THEN o.order_id END) AS nonbrand_orders,
       count(DISTINCT CASE WHEN lower(trim(s.utm_campaign)) = 'brand' THEN s.website_session_id END) AS brand_sessions,
       count(DISTINCT CASE WHEN lower(trim(s.utm_campaign)) = 'brand' THEN o.order_id END) AS brand_orders
FROM website_sessions s
LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
WHERE s.created_at < TIMESTAMP '2012-11-27 00:00:00'
  AND lower(trim(s.utm_source)) = 'gsearch'
GROUP BY 1, 2
ORDER BY 1, 2
