-- Visitors by the channel label of their first session, how many ever order and the calendar days to the first order.
WITH tagged AS (
    SELECT user_id, CAST(created_at AS DATE) AS day,
           CASE WHEN utm_source IS NOT NULL AND lower(trim(utm_campaign)) = 'nonbrand' THEN 'paid_nonbrand'
                WHEN utm_source IS NOT NULL AND lower(trim(utm_campaign)) = 'brand' THEN 'paid_brand'
                WHEN utm_source IS NOT NULL THEN 'paid_other'
                WHEN http_referer IS NOT NULL THEN 'organic_search'
                ELSE 'direct_type_in' END AS channel,
           row_number() OVER (PARTITION BY user_id ORDER BY website_session_id) AS n
    FROM website_sessions
), first_order AS (
    SELECT user_id, CAST(created_at AS DATE) AS order_day,
           row_number() OVER (PARTITION BY user_id ORDER BY order_id) AS n
    FROM shop_orders
), lags AS (
    SELECT t.channel, o.order_day IS NOT NULL AS bought,
           CAST(datediff('day', t.day, o.order_day) AS INTEGER) AS days
    FROM tagged t
    LEFT JOIN first_order o ON o.user_id = t.user_id AND o.n = 1
    WHERE t.n = 1
)
SELECT channel AS first_channel,
       count(*) AS visitors,
       count(CASE WHEN bought THEN 1 END) AS buyers,
       CAST(count(CASE WHEN bought THEN 1 END) AS DOUBLE) / NULLIF(count(*), 0) AS buyer_rate,
       avg(days) AS avg_days_to_first_order,
       min(days) AS min_days_to_first_order,
       max(days) AS max_days_to_first_order
FROM lags
GROUP BY 1
ORDER BY 1
