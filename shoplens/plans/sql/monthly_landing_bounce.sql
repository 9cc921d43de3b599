-- Monthly landings per landing URL (month of the landing view) and the one-view bounce rate.
WITH first_view AS (
    SELECT website_session_id, min(website_pageview_id) AS first_id
    FROM website_pageviews
    GROUP BY 1
), landing AS (
    SELECT DISTINCT f.website_session_id, p.pageview_url AS landing_page, p.created_at AS landing_at
    FROM first_view f
    JOIN website_pageviews p ON p.website_pageview_id = f.first_id
), depth AS (
    SELECT l.website_session_id, l.landing_page, l.landing_at, count(DISTINCT p.website_pageview_id) AS views
    FROM landing l
    JOIN website_pageviews p ON p.website_session_id = l.website_session_id
    GROUP BY 1, 2, 3
)
SELECT CAST(year(landing_at) AS INTEGER) AS yr,
       CAST(month(landing_at) AS INTEGER) AS mo,
       landing_page,
       count(*) AS sessions,
       count(CASE WHEN views = 1 THEN 1 END) AS bounced_sessions,
       CAST(count(CASE WHEN views = 1 THEN 1 END) AS DOUBLE) / NULLIF(count(*), 0) AS bounce_rate
FROM depth
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
