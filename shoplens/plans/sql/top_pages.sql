-- Distinct views per exact URL before 2012-06-09, most viewed first (the column keeps the name sessions).
SELECT pageview_url, count(DISTINCT website_pageview_id) AS sessions
FROM website_pageviews
WHERE created_at < TIMESTAMP '2012-06-09 00:00:00'
GROUP BY 1
ORDER BY 2 DESC, 1
