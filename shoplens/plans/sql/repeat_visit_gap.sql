-- Visitors by the channel of their first and second session and the calendar days between them.
WITH tagged AS (
    SELECT website_session_id, user_id, CAST(created_at AS DATE) AS day,
           CASE WHEN utm_source IS NOT NULL AND lower(trim(utm_campaign)) = 'nonbrand' THEN 'paid_nonbrand'
                WHEN utm_source IS NOT NULL AND lower(trim(utm_campaign)) = 'brand' THEN 'paid_brand'
                WHEN utm_source IS NOT NULL THEN 'paid_other'
                WHEN http_referer IS NOT NULL THEN 'organic_search'
                ELSE 'direct_type_in' END AS channel
    FROM website_sessions
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY website_session_id) AS n
    FROM tagged
), pairs AS (
    SELECT f.channel AS first_channel, s.channel AS second_channel,
           CAST(datediff('day', f.day, s.day) AS INTEGER) AS days
    FROM ranked f
    LEFT JOIN ranked s ON s.user_id = f.user_id AND s.n = 2
    WHERE f.n = 1
)
SELECT first_channel, second_channel, count(*) AS visitors,
       avg(days) AS avg_days_to_return, min(days) AS min_days_to_return, max(days) AS max_days_to_return
FROM pairs
GROUP BY 1, 2
ORDER BY 1, 2 NULLS FIRST
