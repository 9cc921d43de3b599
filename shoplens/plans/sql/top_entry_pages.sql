-- Sessions landing on each URL among views before 2012-06-12, largest first.
WITH first_view AS (
    SELECT website_session_id, min(website_pageview_id) AS first_pageview_id
    FROM website_pageviews
    WHERE created_at < TIMESTAMP '2012-06-12 00:00:00'
    GROUP BY 1
), landing AS (
    SELECT DISTINCT f.website_session_id, p.pageview_url AS landing_page
    FROM first_view f
    JOIN website_pageviews p ON p.website_pageview_id = f.first_pageview_id
)
SELECT landing_page, count(*) AS sessions_hitting_this_landing_page
FROM landing
GROUP BY 1
ORDER BY 2 DESC, 1
