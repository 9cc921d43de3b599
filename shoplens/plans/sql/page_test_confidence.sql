-- Lift of the landing and the billing test with its 95% confidence interval.
WITH cohort AS (
    SELECT website_session_id FROM website_sessions
    WHERE created_at < TIMESTAMP '2012-07-28 00:00:00' AND lower(trim(utm_source)) = 'gsearch' AND lower(trim(utm_campaign)) = 'nonbrand'
), landed AS (
    SELECT website_session_id, arg_min(pageview_url, website_pageview_id) AS page
    FROM website_pageviews JOIN cohort USING (website_session_id)
    WHERE website_pageview_id >= (SELECT min(website_pageview_id) FROM website_pageviews WHERE pageview_url = '/lander-1')
    GROUP BY 1
), billed AS (
    SELECT website_session_id, pageview_url AS page, count(DISTINCT website_pageview_id) AS n_views
    FROM website_pageviews
    WHERE created_at > TIMESTAMP '2012-09-10 00:00:00' AND created_at < TIMESTAMP '2012-11-10 00:00:00'
    GROUP BY 1, 2
), per_session AS (
    SELECT website_session_id, count(*) AS n_orders, sum(price_usd) AS revenue FROM shop_orders GROUP BY 1
), worth AS (
    SELECT page, CAST(coalesce(n_orders, 0) AS DOUBLE) AS worth FROM landed LEFT JOIN per_session USING (website_session_id)
    UNION ALL
    SELECT page, CAST(n_views * revenue AS DOUBLE) FROM billed LEFT JOIN per_session USING (website_session_id)
    WHERE page IN ('/billing', '/billing-2')
), by_page AS (
    SELECT page, count(*) AS n, sum(worth) / count(*) AS mean, var_pop(coalesce(worth, 0)) / count(*) AS error FROM worth GROUP BY 1
)
SELECT t.test,
       coalesce(c.n, 0) AS control_sessions,
       coalesce(v.n, 0) AS variant_sessions,
       c.mean AS control_value,
       v.mean AS variant_value,
       v.mean - c.mean AS lift,
       v.mean - c.mean - 1.96 * sqrt(c.error + v.error) AS lift_low,
       v.mean - c.mean + 1.96 * sqrt(c.error + v.error) AS lift_high
FROM (VALUES ('landing', '/home', '/lander-1'), ('billing', '/billing', '/billing-2')) t(test, control, variant)
LEFT JOIN by_page c ON c.page = t.control
LEFT JOIN by_page v ON v.page = t.variant
