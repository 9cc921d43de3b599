-- How often each page is followed by each other page in a session; NULL where the session ends.
WITH views AS (
    SELECT DISTINCT website_session_id, website_pageview_id, split_part(pageview_url, '?', 1) AS page
    FROM website_pageviews
), steps AS (
    SELECT page, lead(page) OVER (PARTITION BY website_session_id ORDER BY website_pageview_id) AS next_page
    FROM views
)
SELECT page, next_page, count(*) AS views,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM steps t WHERE t.page = s.page) AS share
FROM steps s
GROUP BY page, next_page
ORDER BY page, next_page NULLS FIRST
