-- Bounce rate of gsearch nonbrand sessions (before 2012-07-28) landing on /home or /lander-1
-- among views above the first /lander-1 view; a bounce is one distinct view id.
WITH cut AS (
    SELECT min(website_pageview_id) AS cut_id FROM website_pageviews WHERE pageview_url = '/lander-1'
), cohort AS (
    SELECT website_session_id FROM website_sessions
    WHERE created_at < TIMESTAMP '2012-07-28 00:00:00' AND lower(trim(utm_source)) = 'gsearch' AND lower(trim(utm_campaign)) = 'nonbrand'
), first_view AS (
    SELECT p.website_session_id, min(p.website_pageview_id) AS first_id
    FROM website_pageviews p
    JOIN cohort c ON c.website_session_id = p.website_session_id
    WHERE p.website_pageview_id > (SELECT cut_id FROM cut)
    GROUP BY 1
), landing AS (
    SELECT DISTINCT f.website_session_id, p.pageview_url AS landing_page
    FROM first_view f
    JOIN website_pageviews p ON p.website_pageview_id = f.first_id
    WHERE p.pageview_url IN ('/home', '/lander-1')
), depth AS (
    SELECT l.website_session_id, l.landing_page, count(DISTINCT p.website_pageview_id) AS views
    FROM landing l
    JOIN website_pageviews p ON p.website_session_id = l.website_session_id
    GROUP BY 1, 2
)
SELECT landing_page,
       count(*) AS total_sessions,
       count(CASE WHEN views = 1 THEN 1 END) AS bounce_sessions,
       CAST(count(CASE WHEN views = 1 THEN 1 END) AS DOUBLE) / NULLIF(count(*), 0) AS bounce_rate
FROM depth
GROUP BY 1
ORDER BY 1
