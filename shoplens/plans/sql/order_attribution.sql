-- Orders and revenue per channel by first touch, last touch and equal shares of all touches.
WITH visits AS (
    SELECT user_id, website_session_id,
           coalesce(lower(trim(utm_source)), CASE WHEN http_referer IS NULL THEN 'direct_type_in' ELSE 'organic_search' END) AS channel
    FROM website_sessions
), touches AS (
    SELECT o.order_id, o.price_usd, v.channel,
           row_number() OVER (PARTITION BY o.order_id ORDER BY v.website_session_id) AS from_start,
           row_number() OVER (PARTITION BY o.order_id ORDER BY v.website_session_id DESC) AS from_end,
           count(*) OVER (PARTITION BY o.order_id) AS n
    FROM shop_orders o
    LEFT JOIN visits v ON v.user_id = o.user_id AND v.website_session_id <= o.website_session_id
)
SELECT channel,
       count(*) FILTER (from_start = 1) AS first_touch_orders,
       count(*) FILTER (from_end = 1) AS last_touch_orders,
       sum(1.0::DOUBLE / n) AS linear_orders,
       CAST(coalesce(sum(price_usd) FILTER (from_start = 1), 0) AS DECIMAL(22, 2)) AS first_touch_revenue,
       CAST(coalesce(sum(price_usd) FILTER (from_end = 1), 0) AS DECIMAL(22, 2)) AS last_touch_revenue,
       sum(price_usd::DOUBLE / n) AS linear_revenue
FROM touches
GROUP BY channel
ORDER BY channel NULLS FIRST
