-- gsearch nonbrand sessions before 2012-11-27 with an id above the last one that viewed /home.
WITH last_home AS (
    SELECT max(s.website_session_id) AS last_session_id
    FROM website_sessions s
    WHERE s.created_at < TIMESTAMP '2012-11-27 00:00:00'
      AND lower(trim(s.utm_source)) = 'gsearch' AND lower(trim(s.utm_campaign)) = 'nonbrand'
      AND EXISTS (SELECT 1 FROM website_pageviews p
                  WHERE p.website_session_id = s.website_session_id AND p.pageview_url = '/home')
)
SELECT count(*) AS sessions_since_test
    FROM website_sessions
    WHERE created_at < TIMESTAMP '2012-11-27 00:00:00' AND lower(trim(utm_source)) = 'gsearch' AND lower(trim(utm_campaign)) = 'nonbrand'
      AND website_session_id > (SELECT last_session_id FROM last_home)
