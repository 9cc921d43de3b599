-- One row per session: tags, first and last view, landing page, depth, order count and revenue.
WITH views AS (
    SELECT website_session_id,
           min(website_pageview_id) AS first_pageview_id,
           max(website_pageview_id) AS last_pageview_id,
           count(DISTINCT website_pageview_id) AS pageviews,
           count(DISTINCT pageview_url) AS distinct_urls
    FROM website_pageviews
    GROUP BY 1
), urls AS (
    SELECT DISTINCT website_pageview_id, pageview_url FROM website_pageviews
), session_orders AS (
    SELECT website_session_id, count(*) AS n_orders, sum(price_usd) AS revenue
    FROM shop_orders
    GROUP BY 1
)
SELECT s.website_session_id, s.created_at, s.device_type, s.utm_source, s.utm_campaign, s.http_referer,
       v.first_pageview_id, u.pageview_url AS landing_page, v.last_pageview_id,
       coalesce(v.pageviews, 0) AS pageviews,
       coalesce(v.distinct_urls, 0) AS distinct_urls,
       coalesce(o.n_orders, 0) AS n_orders,
       CAST(o.revenue AS DECIMAL(22, 2)) AS revenue
FROM website_sessions s
LEFT JOIN views v ON v.website_session_id = s.website_session_id
LEFT JOIN urls u ON u.website_pageview_id = v.first_pageview_id
LEFT JOIN session_orders o ON o.website_session_id = s.website_session_id
