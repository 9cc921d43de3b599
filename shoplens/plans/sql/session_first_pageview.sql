-- Lowest view id per session among views before 2012-06-12.
SELECT website_session_id, min(website_pageview_id) AS first_pageview_id
FROM website_pageviews
WHERE created_at < TIMESTAMP '2012-06-12 00:00:00'
GROUP BY 1
