-- Whether each gsearch nonbrand session created in (2012-06-19, 2012-07-28) ever saw each page.
WITH cohort AS (
    SELECT website_session_id FROM website_sessions
    WHERE created_at > TIMESTAMP '2012-06-19 00:00:00' AND created_at < TIMESTAMP '2012-07-28 00:00:00'
      AND lower(trim(utm_source)) = 'gsearch' AND lower(trim(utm_campaign)) = 'nonbrand'
)
SELECT c.website_session_id,
           max(CASE WHEN p.pageview_url = '/home' THEN 1 ELSE 0 END) AS saw_homepage,
           max(CASE WHEN p.pageview_url = '/lander-1' THEN 1 ELSE 0 END) AS saw_custom_lander,
           max(CASE WHEN p.pageview_url = '/products' THEN 1 ELSE 0 END) AS product_made_it,
           max(CASE WHEN p.pageview_url = '/the-original-plush-otter' THEN 1 ELSE 0 END) AS detail_made_it,
           max(CASE WHEN p.pageview_url = '/cart' THEN 1 ELSE 0 END) AS cart_made_it,
           max(CASE WHEN p.pageview_url = '/shipping' THEN 1 ELSE 0 END) AS shipping_made_it,
           max(CASE WHEN p.pageview_url = '/billing' THEN 1 ELSE 0 END) AS billing_made_it,
           max(CASE WHEN p.pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS thankyou_made_it
FROM cohort c
LEFT JOIN website_pageviews p ON p.website_session_id = c.website_session_id
GROUP BY 1
