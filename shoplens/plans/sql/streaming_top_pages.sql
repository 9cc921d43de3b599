-- Distinct views per exact URL over the whole pageview table.
SELECT pageview_url, count(DISTINCT website_pageview_id) AS pageviews
FROM website_pageviews
GROUP BY 1
