-- Weekly landings of gsearch nonbrand sessions (2012-06-01 to before 2012-08-31) on /home and /lander-1,
-- bucketed by the landing view's Sunday-first week, with the pooled one-view bounce rate.
WITH cohort AS (
    SELECT website_session_id FROM website_sessions
    WHERE created_at >= TIMESTAMP '2012-06-01 00:00:00' AND created_at < TIMESTAMP '2012-08-31 00:00:00' AND lower(trim(utm_source)) = 'gsearch' AND lower(trim(utm_campaign)) = 'nonbrand'
), first_view AS (
    SELECT p.website_session_id, min(p.website_pageview_id) AS first_id
    FROM website_pageviews p
    JOIN cohort c ON c.website_session_id = p.website_session_id
    GROUP BY 1
), landing AS (
    SELECT DISTINCT f.website_session_id, p.pageview_url AS landing_page, p.created_at AS landing_at
    FROM first_view f
    JOIN website_pageviews p ON p.website_pageview_id = f.first_id
    WHERE p.pageview_url IN ('/home', '/lander-1')
), depth AS (
    SELECT l.website_session_id, l.landing_page, l.landing_at, count(DISTINCT p.website_pageview_id) AS views
    FROM landing l
    JOIN website_pageviews p ON p.website_session_id = l.website_session_id
    GROUP BY 1, 2, 3
)
SELECT min(CAST(landing_at AS DATE)) AS week_start_date,
       count(CASE WHEN landing_page = '/home' THEN 1 END) AS home_sessions,
       count(CASE WHEN landing_page = '/lander-1' THEN 1 END) AS lander_sessions,
       CAST(count(CASE WHEN views = 1 THEN 1 END) AS DOUBLE) / NULLIF(count(*), 0) AS bounce_rate
FROM depth
GROUP BY year(landing_at), strftime(landing_at, '%U')
ORDER BY 1
