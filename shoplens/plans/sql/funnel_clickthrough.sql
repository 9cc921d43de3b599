-- Step-to-step clickthrough of gsearch nonbrand sessions created in (2012-08-05, 2012-09-05) that have views.
WITH cohort AS (
    SELECT website_session_id FROM website_sessions
    WHERE created_at > TIMESTAMP '2012-08-05 00:00:00' AND created_at < TIMESTAMP '2012-09-05 00:00:00'
      AND lower(trim(utm_source)) = 'gsearch' AND lower(trim(utm_campaign)) = 'nonbrand'
), flags AS (
    SELECT c.website_session_id,
           max(CASE WHEN p.pageview_url = '/products' THEN 1 ELSE 0 END) AS s1,
           max(CASE WHEN p.pageview_url = '/the-original-plush-otter' THEN 1 ELSE 0 END) AS s2,
           max(CASE WHEN p.pageview_url = '/cart' THEN 1 ELSE 0 END) AS s3,
           max(CASE WHEN p.pageview_url = '/shipping' THEN 1 ELSE 0 END) AS s4,
           max(CASE WHEN p.pageview_url = '/billing' THEN 1 ELSE 0 END) AS s5,
           max(CASE WHEN p.pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS s6
    FROM cohort c
    JOIN website_pageviews p ON p.website_session_id = c.website_session_id
    GROUP BY 1
), n AS (
    SELECT count(*) AS n0, sum(s1) AS n1, sum(s2) AS n2, sum(s3) AS n3, sum(s4) AS n4, sum(s5) AS n5, sum(s6) AS n6
    FROM flags
)
SELECT CAST(n1 AS DOUBLE) / NULLIF(n0, 0) AS lander_click_rt,
       CAST(n2 AS DOUBLE) / NULLIF(n1, 0) AS products_click_rt,
       CAST(n3 AS DOUBLE) / NULLIF(n2, 0) AS detail_click_rt,
       CAST(n4 AS DOUBLE) / NULLIF(n3, 0) AS cart_click_rt,
       CAST(n5 AS DOUBLE) / NULLIF(n4, 0) AS shipping_click_rt,
       CAST(n6 AS DOUBLE) / NULLIF(n5, 0) AS billing_click_rt
FROM n
