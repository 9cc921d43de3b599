-- Per month of a /products view: sessions seeing it, those with any later view id, and their orders.
WITH member AS (
    SELECT website_session_id,
           CAST(year(created_at) AS INTEGER) AS yr,
           CAST(month(created_at) AS INTEGER) AS mo,
           min(website_pageview_id) AS page_view_id
    FROM website_pageviews
    WHERE pageview_url = '/products'
    GROUP BY 1, 2, 3
), clicked AS (
    SELECT m.website_session_id, m.yr, m.mo,
           max(CASE WHEN p.website_pageview_id > m.page_view_id THEN 1 ELSE 0 END) AS went_on
    FROM member m
    JOIN website_pageviews p ON p.website_session_id = m.website_session_id
    GROUP BY 1, 2, 3
)
SELECT c.yr, c.mo,
       count(DISTINCT c.website_session_id) AS sessions_to_product_page,
       count(DISTINCT CASE WHEN c.went_on = 1 THEN c.website_session_id END) AS clicked_to_next_page,
       CAST(count(DISTINCT CASE WHEN c.went_on = 1 THEN c.website_session_id END) AS DOUBLE)
           / NULLIF(count(DISTINCT c.website_session_id), 0) AS clickthrough_rt,
       count(DISTINCT o.order_id) AS orders,
       CAST(count(DISTINCT o.order_id) AS DOUBLE) / NULLIF(count(DISTINCT c.website_session_id), 0) AS products_to_order_rt
FROM clicked c
LEFT JOIN shop_orders o ON o.website_session_id = c.website_session_id
GROUP BY 1, 2
ORDER BY 1, 2
