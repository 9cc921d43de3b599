-- Landing page (views before 2012-06-14) and distinct URLs over all views of each landing session.
WITH first_view AS (
    SELECT website_session_id, min(website_pageview_id) AS first_pageview_id
    FROM website_pageviews
    WHERE created_at < TIMESTAMP '2012-06-14 00:00:00'
    GROUP BY 1
), landing AS (
    SELECT DISTINCT f.website_session_id, p.pageview_url AS landing_page
    FROM first_view f
    JOIN website_pageviews p ON p.website_pageview_id = f.first_pageview_id
)
SELECT l.website_session_id, l.landing_page, count(DISTINCT p.pageview_url) AS page_cnt
FROM landing l
JOIN website_pageviews p ON p.website_session_id = l.website_session_id
GROUP BY 1, 2
