-- One row per visitor of sessions or orders, with orders and revenue net of refunds.
WITH visits AS (
    SELECT user_id, count(*) AS sessions, min(created_at) AS first_session_at, max(created_at) AS last_session_at,
           arg_min(coalesce(lower(trim(utm_source)), CASE WHEN http_referer IS NULL THEN 'direct_type_in' ELSE 'organic_search' END),
                   website_session_id) AS first_channel
    FROM website_sessions GROUP BY 1
), refund AS (
    SELECT o.user_id, sum(r.refund_amount_usd) AS refunded
    FROM (SELECT DISTINCT * FROM order_item_refunds) r
    JOIN (SELECT DISTINCT * FROM order_items) i USING (order_item_id)
    JOIN shop_orders o USING (order_id)
    GROUP BY 1
), bought AS (
    SELECT user_id, count(*) AS orders, min(created_at) AS first_order_at, max(created_at) AS last_order_at, sum(price_usd) AS revenue
    FROM shop_orders GROUP BY 1
)
SELECT user_id, coalesce(sessions, 0) AS sessions, first_session_at, last_session_at, first_channel,
       coalesce(orders, 0) AS orders, first_order_at, last_order_at,
       CAST(coalesce(revenue, 0) AS DECIMAL(22, 2)) AS revenue,
       CAST(coalesce(refunded, 0) AS DECIMAL(22, 2)) AS refunded,
       CAST(coalesce(revenue, 0) - coalesce(refunded, 0) AS DECIMAL(22, 2)) AS net_revenue
FROM visits FULL JOIN bought USING (user_id) LEFT JOIN refund USING (user_id)
