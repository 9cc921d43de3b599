-- Sessions per landing URL (lowest view id) and sessions reaching each checkout step, whole history.
WITH first_view AS (
    SELECT website_session_id, min(website_pageview_id) AS first_id,
           max(CASE WHEN pageview_url = '/products' THEN 1 ELSE 0 END) AS to_products,
           max(CASE WHEN pageview_url IN ('/the-original-plush-otter', '/the-sweetheart-fox', '/the-birthday-panda', '/the-pocket-koala') THEN 1 ELSE 0 END) AS to_detail,
           max(CASE WHEN pageview_url = '/cart' THEN 1 ELSE 0 END) AS to_cart,
           max(CASE WHEN pageview_url = '/shipping' THEN 1 ELSE 0 END) AS to_shipping,
           max(CASE WHEN pageview_url IN ('/billing', '/billing-2') THEN 1 ELSE 0 END) AS to_billing,
           max(CASE WHEN pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS to_thankyou
    FROM website_pageviews
    GROUP BY 1
), urls AS (
    SELECT DISTINCT website_pageview_id, pageview_url FROM website_pageviews
)
SELECT u.pageview_url AS landing_page,
       count(*) AS sessions,
       CAST(sum(to_products) AS BIGINT) AS to_products,
       CAST(sum(to_detail) AS BIGINT) AS to_detail,
       CAST(sum(to_cart) AS BIGINT) AS to_cart,
       CAST(sum(to_shipping) AS BIGINT) AS to_shipping,
       CAST(sum(to_billing) AS BIGINT) AS to_billing,
       CAST(sum(to_thankyou) AS BIGINT) AS to_thankyou
FROM first_view f
JOIN urls u ON u.website_pageview_id = f.first_id
GROUP BY 1
ORDER BY 2 DESC, 1
