-- Revenue lift of /billing-2 over /billing times the billing views of the following month.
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
), volume AS (
    SELECT count(DISTINCT website_pageview_id) AS billing_sessions_past_month
    FROM website_pageviews
    WHERE pageview_url IN ('/billing', '/billing-2')
      AND created_at BETWEEN TIMESTAMP '2012-10-27 00:00:00' AND TIMESTAMP '2012-11-27 00:00:00'
), vals AS (
    SELECT (SELECT revenue_per_billing_page_seen FROM by_version WHERE billing_version_seen = '/billing') AS control_revenue,
           (SELECT revenue_per_billing_page_seen FROM by_version WHERE billing_version_seen = '/billing-2') AS variant_revenue,
           (SELECT billing_sessions_past_month FROM volume) AS billing_sessions_past_month
)
SELECT control_revenue, variant_revenue, variant_revenue - control_revenue AS lift, billing_sessions_past_month,
       (variant_revenue - control_revenue) * billing_sessions_past_month AS test_value
FROM vals
