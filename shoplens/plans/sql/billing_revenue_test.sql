-- Revenue per session that saw each billing page version between 2012-09-10 and 2012-11-10.
WITH views AS (
    SELECT DISTINCT website_pageview_id, website_session_id, pageview_url
    FROM website_pageviews
    WHERE created_at > TIMESTAMP '2012-09-10 00:00:00' AND created_at < TIMESTAMP '2012-11-10 00:00:00'
      AND pageview_url IN ('/billing', '/billing-2')
), session_revenue AS (
    SELECT website_session_id, sum(price_usd) AS revenue FROM shop_orders GROUP BY 1
), by_version AS (
    SELECT v.pageview_url AS billing_version_seen,
           count(DISTINCT v.website_session_id) AS sessions,
           CAST(sum(r.revenue) AS DOUBLE) / NULLIF(count(DISTINCT v.website_session_id), 0) AS revenue_per_billing_page_seen
    FROM views v
    LEFT JOIN session_revenue r ON r.website_session_id = v.website_session_id
    GROUP BY 1
)
SELECT * FROM by_version ORDER BY 1
