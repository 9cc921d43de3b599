-- Conversion and revenue per session for each channel test and device.
WITH tagged AS (
    SELECT website_session_id, device_type, 'gsearch_nonbrand' AS channel
    FROM website_sessions
    WHERE lower(trim(utm_source)) = 'gsearch' AND lower(trim(utm_campaign)) = 'nonbrand'
    UNION ALL
    SELECT website_session_id, device_type, 'bsearch_nonbrand'
    FROM website_sessions
    WHERE lower(trim(utm_source)) = 'bsearch' AND lower(trim(utm_campaign)) = 'nonbrand'
    UNION ALL
    SELECT website_session_id, device_type, 'brand_search'
    FROM website_sessions
    WHERE lower(trim(utm_campaign)) = 'brand'
    UNION ALL
    SELECT website_session_id, device_type, 'organic_search'
    FROM website_sessions
    WHERE utm_source IS NULL AND http_referer IS NOT NULL
    UNION ALL
    SELECT website_session_id, device_type, 'direct_type_in'
    FROM website_sessions
    WHERE utm_source IS NULL AND http_referer IS NULL
)
SELECT t.channel,
       t.device_type,
       count(DISTINCT t.website_session_id) AS sessions,
       count(DISTINCT o.order_id) AS orders,
       CAST(count(DISTINCT o.order_id) AS DOUBLE) / NULLIF(count(DISTINCT t.website_session_id), 0) AS conv_rate,
       CAST(sum(o.price_usd) AS DOUBLE) / NULLIF(count(DISTINCT t.website_session_id), 0) AS revenue_per_session
FROM tagged t
LEFT JOIN shop_orders o ON o.website_session_id = t.website_session_id
GROUP BY 1, 2
ORDER BY 1, 2
