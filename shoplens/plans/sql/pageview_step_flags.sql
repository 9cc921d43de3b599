-- Every distinct view of gsearch nonbrand sessions created in (2012-06-19, 2012-07-28) with page flags;
-- a session without views keeps one all-zero row.
WITH cohort AS (
    SELECT website_session_id FROM website_sessions
    WHERE created_at > TIMESTAMP '2012-06-19 00:00:00' AND created_at < TIMESTAMP '2012-07-28 00:00:00'
      AND lower(trim(utm_source)) = 'gsearch' AND lower(trim(utm_campaign)) = 'nonbrand'
)
SELECT DISTINCT c.website_session_id, p.website_pageview_id, p.pageview_url,
       CASE WHEN p.pageview_url = '/home' THEN 1 ELSE 0 END AS homepage,
       CASE WHEN p.pageview_url = '/lander-1' THEN 1 ELSE 0 END AS custom_lander,
       CASE WHEN p.pageview_url = '/products' THEN 1 ELSE 0 END AS products_page,
       CASE WHEN p.pageview_url = '/the-original-plush-otter' THEN 1 ELSE 0 END AS detail_page,
       CASE WHEN p.pageview_url = '/cart' THEN 1 ELSE 0 END AS cart_page,
       CASE WHEN p.pageview_url = '/shipping' THEN 1 ELSE 0 END AS shipping_page,
       CASE WHEN p.pageview_url = '/billing' THEN 1 ELSE 0 END AS billing_page,
       CASE WHEN p.pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END AS thankyou_page
FROM cohort c
LEFT JOIN website_pageviews p ON p.website_session_id = c.website_session_id
