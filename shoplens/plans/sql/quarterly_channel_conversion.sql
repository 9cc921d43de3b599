-- Quarterly conversion in five independent channel tests; NULL for a channel without sessions.
WITH tagged AS (
    SELECT s.website_session_id, s.created_at, o.order_id,
           lower(trim(s.utm_source)) = 'gsearch' AND lower(trim(s.utm_campaign)) = 'nonbrand' AS gn,
           lower(trim(s.utm_source)) = 'bsearch' AND lower(trim(s.utm_campaign)) = 'nonbrand' AS bn,
           lower(trim(s.utm_campaign)) = 'brand' AS br,
           s.utm_source IS NULL AND s.http_referer IS NOT NULL AS org,
           s.utm_source IS NULL AND s.http_referer IS NULL AS dir
    FROM website_sessions s
    LEFT JOIN shop_orders o ON o.website_session_id = s.website_session_id
)
SELECT CAST(year(created_at) AS INTEGER) AS yr,
       CAST(quarter(created_at) AS INTEGER) AS qtr,
       CAST(count(DISTINCT CASE WHEN gn THEN order_id END) AS DOUBLE) / NULLIF(count(DISTINCT CASE WHEN gn THEN website_session_id END), 0) AS gsearch_nonbrand_conv_rt,
       CAST(count(DISTINCT CASE WHEN bn THEN order_id END) AS DOUBLE) / NULLIF(count(DISTINCT CASE WHEN bn THEN website_session_id END), 0) AS bsearch_nonbrand_conv_rt,
       CAST(count(DISTINCT CASE WHEN br THEN order_id END) AS DOUBLE) / NULLIF(count(DISTINCT CASE WHEN br THEN website_session_id END), 0) AS brand_search_conv_rt,
       CAST(count(DISTINCT CASE WHEN org THEN order_id END) AS DOUBLE) / NULLIF(count(DISTINCT CASE WHEN org THEN website_session_id END), 0) AS organic_search_conv_rt,
       CAST(count(DISTINCT CASE WHEN dir THEN order_id END) AS DOUBLE) / NULLIF(count(DISTINCT CASE WHEN dir THEN website_session_id END), 0) AS direct_type_in_conv_rt
FROM tagged
GROUP BY 1, 2
ORDER BY 1, 2
