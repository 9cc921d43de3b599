-- Orders per quarter of the session from five independent channel tests.
SELECT CAST(year(s.created_at) AS INTEGER) AS yr,
       CAST(quarter(s.created_at) AS INTEGER) AS qtr,
       count(DISTINCT CASE WHEN lower(trim(s.utm_source)) = 'gsearch' AND lower(trim(s.utm_campaign)) = 'nonbrand' THEN o.order_id END) AS gsearch_nonbrand_orders,
       count(DISTINCT CASE WHEN lower(trim(s.utm_source)) = 'bsearch' AND lower(trim(s.utm_campaign)) = 'nonbrand' THEN o.order_id END) AS bsearch_nonbrand_orders,
       count(DISTINCT CASE WHEN lower(trim(s.utm_campaign)) = 'brand' THEN o.order_id END) AS brand_search_orders,
       count(DISTINCT CASE WHEN s.utm_source IS NULL AND s.http_referer IS NOT NULL THEN o.order_id END) AS organic_search_orders,
       count(DISTINCT CASE WHEN s.utm_source IS NULL AND s.http_referer IS NULL THEN o.order_id END) AS direct_type_in_orders
FROM website_sessions s
LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
GROUP BY 1, 2
ORDER BY 1, 2
