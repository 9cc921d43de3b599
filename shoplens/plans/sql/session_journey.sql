-- Per session in the pageviews: first and last view, landing page, depth and funnel flags.
WITH agg AS (
    SELECT website_session_id,
           min(website_pageview_id) AS first_pageview_id,
           max(website_pageview_id) AS last_pageview_id,
           count(DISTINCT website_pageview_id) AS pageviews,
           count(DISTINCT pageview_url) AS distinct_urls,
           max(CASE WHEN pageview_url = '/products' THEN 1 ELSE 0 END) AS saw_products,
           max(CASE WHEN pageview_url IN ('/the-original-plush-otter', '/the-sweetheart-fox', '/the-birthday-panda', '/the-pocket-koala') THEN 1 ELSE 0 END) AS saw_product_detail,
           max(CASE WHEN pageview_url = '/cart' THEN 1 ELSE 0 END) AS saw_cart,
           max(CASE WHEN pageview_url = '/shipping' THEN 1 ELSE 0 END) AS saw_shipping,
           max(CASE WHEN pageview_url IN ('/billing', '/billing-2') THEN 1 ELSE 0 END) AS saw_billing,
           max(CASE WHEN pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS saw_thankyou
    FROM website_pageviews
    GROUP BY 1
), urls AS (
    SELECT DISTINCT website_pageview_id, pageview_url FROM website_pageviews
)
SELECT a.website_session_id, a.first_pageview_id, a.last_pageview_id, u.pageview_url AS landing_page,
       a.pageviews, a.distinct_urls, a.saw_products, a.saw_product_detail, a.saw_cart, a.saw_shipping,
       a.saw_billing, a.saw_thankyou
FROM agg a
JOIN urls u ON u.website_pageview_id = a.first_pageview_id
