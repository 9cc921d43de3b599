-- Conversion of gsearch nonbrand sessions before 2012-04-14: one row.
WITH cohort AS (
    SELECT website_session_id
    FROM website_sessions
    WHERE created_at < TIMESTAMP '2012-04-14 00:00:00'
      AND lower(trim(utm_source)) = 'gsearch'
      AND lower(trim(utm_campaign)) = 'nonbrand'
), totals AS (
    SELECT count(DISTINCT c.website_session_id) AS sessions,
           count(DISTINCT o.order_id) AS orders
    FROM cohort c
    LEFT JOIN shop_orders o ON o.website_session_id = c.website_session_id
)
SELECT sessions, orders, CAST(orders AS DOUBLE) / NULLIF(sessions, 0) AS cvr
FROM totals
