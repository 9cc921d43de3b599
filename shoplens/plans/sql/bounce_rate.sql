-- Sessions landing on /home (views before 2012-06-14) and those with one distinct URL overall.
WITH first_view AS (
    SELECT website_session_id, min(website_pageview_id) AS first_pageview_id
    FROM website_pageviews
    WHERE created_at < TIMESTAMP '2012-06-14 00:00:00'
    GROUP BY 1
), landing AS (
    SELECT DISTINCT f.website_session_id, p.pageview_url AS landing_page
    FROM first_view f
    JOIN website_pageviews p ON p.website_pageview_id = f.first_pageview_id
), depth AS (
    SELECT l.website_session_id, count(DISTINCT p.pageview_url) AS page_cnt
    FROM landing l
    JOIN website_pageviews p ON p.website_session_id = l.website_session_id
    WHERE l.landing_page = '/home'
    GROUP BY 1
)
SELECT count(*) AS sessions,
       count(CASE WHEN page_cnt = 1 THEN 1 END) AS bounced_sessions,
       CAST(count(CASE WHEN page_cnt = 1 THEN 1 END) AS DOUBLE) / NULLIF(count(*), 0) AS bounce_rate
FROM depth
