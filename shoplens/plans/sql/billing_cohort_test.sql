-- Billing page test for gsearch nonbrand sessions, counted over pairs of billing and thank-you views.
WITH views AS (
    SELECT DISTINCT * FROM website_pageviews
), anchors AS (
    SELECT v.* FROM views v
    JOIN website_sessions s ON s.website_session_id = v.website_session_id
        AND lower(trim(s.utm_source)) = 'gsearch' AND lower(trim(s.utm_campaign)) = 'nonbrand'
    WHERE v.created_at < TIMESTAMP '2012-11-10 00:00:00' AND v.pageview_url IN ('/billing', '/billing-2')
      AND v.website_pageview_id >= (SELECT min(website_pageview_id) FROM views WHERE pageview_url = '/billing-2')
)
SELECT a.pageview_url, count(DISTINCT a.website_session_id) AS sessions, count(t.website_pageview_id) AS orders,
       CAST(count(t.website_pageview_id) AS DOUBLE) / count(DISTINCT a.website_session_id) AS billing_ratio
FROM anchors a
LEFT JOIN views t ON t.website_session_id = a.website_session_id AND t.pageview_url = '/thank-you-for-your-order'
GROUP BY 1
ORDER BY 1
