-- URL of each session's lowest-id view among views before 2012-06-12.
WITH first_view AS (
    SELECT website_session_id, min(website_pageview_id) AS first_pageview_id
    FROM website_pageviews
    WHERE created_at < TIMESTAMP '2012-06-12 00:00:00'
    GROUP BY 1
)
SELECT DISTINCT f.website_session_id, p.pageview_url AS landing_page
FROM first_view f
JOIN website_pageviews p ON p.website_pageview_id = f.first_pageview_id
