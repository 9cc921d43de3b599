-- Lift of /lander-1 over /home conversion times the sessions since the test.
WITH cut AS (
    SELECT min(website_pageview_id) AS cut_id FROM website_pageviews WHERE pageview_url = '/lander-1'
), cohort AS (
    SELECT website_session_id FROM website_sessions
    WHERE created_at < TIMESTAMP '2012-07-28 00:00:00' AND lower(trim(utm_source)) = 'gsearch' AND lower(trim(utm_campaign)) = 'nonbrand'
), first_view AS (
    SELECT p.website_session_id, min(p.website_pageview_id) AS first_id
    FROM website_pageviews p
    JOIN cohort c ON c.website_session_id = p.website_session_id
    WHERE p.website_pageview_id >= (SELECT cut_id FROM cut)
    GROUP BY 1
), landing AS (
    SELECT DISTINCT f.website_session_id, p.pageview_url AS landing_page
    FROM first_view f
    JOIN website_pageviews p ON p.website_pageview_id = f.first_id
    WHERE p.pageview_url IN ('/home', '/lander-1')
), conv AS (
    SELECT l.landing_page,
           count(DISTINCT l.website_session_id) AS sessions,
           count(DISTINCT o.order_id) AS orders,
           CAST(count(DISTINCT o.order_id) AS DOUBLE) / NULLIF(count(DISTINCT l.website_session_id), 0) AS conv_rate
    FROM landing l
    LEFT JOIN shop_orders o ON o.website_session_id = l.website_session_id
    GROUP BY 1
), last_home AS (
    SELECT max(s.website_session_id) AS last_session_id
    FROM website_sessions s
    WHERE s.created_at < TIMESTAMP '2012-11-27 00:00:00'
      AND lower(trim(s.utm_source)) = 'gsearch' AND lower(trim(s.utm_campaign)) = 'nonbrand'
      AND EXISTS (SELECT 1 FROM website_pageviews p
                  WHERE p.website_session_id = s.website_session_id AND p.pageview_url = '/home')
), since AS (
    SELECT count(*) AS sessions_since_test
    FROM website_sessions
    WHERE created_at < TIMESTAMP '2012-11-27 00:00:00' AND lower(trim(utm_source)) = 'gsearch' AND lower(trim(utm_campaign)) = 'nonbrand'
      AND website_session_id > (SELECT last_session_id FROM last_home)
), rates AS (
    SELECT (SELECT conv_rate FROM conv WHERE landing_page = '/home') AS control_rate,
           (SELECT conv_rate FROM conv WHERE landing_page = '/lander-1') AS variant_rate,
           (SELECT sessions_since_test FROM since) AS sessions_since_test
)
SELECT control_rate, variant_rate, variant_rate - control_rate AS lift, sessions_since_test,
       (variant_rate - control_rate) * sessions_since_test AS incremental_orders
FROM rates
