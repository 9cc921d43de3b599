-- Monthly sessions, orders and conversion per channel test, one row per month and channel with sessions.
WITH tagged AS (
    SELECT s.website_session_id, s.created_at, 'gsearch_nonbrand' AS channel
    FROM website_sessions s
    WHERE lower(trim(s.utm_source)) = 'gsearch' AND lower(trim(s.utm_campaign)) = 'nonbrand'
    UNION ALL
    SELECT s.website_session_id, s.created_at, 'bsearch_nonbrand'
    FROM website_sessions s
    WHERE lower(trim(s.utm_source)) = 'bsearch' AND lower(trim(s.utm_campaign)) = 'nonbrand'
    UNION ALL
    SELECT s.website_session_id, s.created_at, 'brand_search'
    FROM website_sessions s
    WHERE lower(trim(s.utm_campaign)) = 'brand'
    UNION ALL
    SELECT s.website_session_id, s.created_at, 'organic_search'
    FROM website_sessions s
    WHERE s.utm_source IS NULL AND s.http_referer IS NOT NULL
    UNION ALL
    SELECT s.website_session_id, s.created_at, 'direct_type_in'
    FROM website_sessions s
    WHERE s.utm_source IS NULL AND s.http_referer IS NULL
)
SELECT CAST(year(t.created_at) AS INTEGER) AS yr,
       CAST(month(t.created_at) AS INTEGER) AS mo,
       t.channel,
       count(DISTINCT t.website_session_id) AS sessions,
       count(DISTINCT o.order_id) AS orders,
       CAST(count(DISTINCT o.order_id) AS DOUBLE) / NULLIF(count(DISTINCT t.website_session_id), 0) AS conv_rate
FROM tagged t
LEFT JOIN shop_orders o ON o.website_session_id = t.website_session_id
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
