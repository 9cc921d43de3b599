-- Every order that disagrees with its items, session or thank-you page, and thank-you pages without an order.
WITH totals AS (
    SELECT order_id, sum(price_usd) AS revenue, sum(cogs_usd) AS cost, count(*) AS n
    FROM (SELECT DISTINCT * FROM order_items)
    GROUP BY 1
), compared AS (
    SELECT o.*, coalesce(t.revenue, 0) AS revenue, coalesce(t.cost, 0) AS cost, coalesce(t.n, 0) AS n
    FROM shop_orders o LEFT JOIN totals t USING (order_id)
), thanked AS (
    SELECT DISTINCT website_session_id FROM website_pageviews WHERE pageview_url = '/thank-you-for-your-order'
)
SELECT 'revenue_differs' AS problem, order_id AS record_id, CAST(price_usd - revenue AS DECIMAL(22, 2)) AS difference
FROM compared WHERE price_usd <> revenue
UNION ALL
SELECT 'cost_differs', order_id, CAST(cogs_usd - cost AS DECIMAL(22, 2)) FROM compared WHERE cogs_usd <> cost
UNION ALL
SELECT 'item_count_differs', order_id, CAST(items_purchased - n AS DECIMAL(22, 2)) FROM compared WHERE items_purchased <> n
UNION ALL
SELECT 'items_without_order', order_id, NULL FROM totals WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
UNION ALL
SELECT 'order_without_session', order_id, NULL FROM shop_orders
WHERE website_session_id NOT IN (SELECT website_session_id FROM website_sessions)
UNION ALL
SELECT 'order_without_thank_you', order_id, NULL FROM shop_orders
WHERE website_session_id NOT IN (SELECT website_session_id FROM thanked)
UNION ALL
SELECT 'thank_you_without_order', website_session_id, NULL FROM thanked
WHERE website_session_id NOT IN (SELECT website_session_id FROM shop_orders)
