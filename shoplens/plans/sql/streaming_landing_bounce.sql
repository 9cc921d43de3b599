-- Sessions per landing URL (lowest view id) and those with exactly one distinct view, over all views.
WITH per_session AS (
    SELECT website_session_id, min(website_pageview_id) AS first_id, count(DISTINCT website_pageview_id) AS views
    FROM website_pageviews
    GROUP BY 1
), urls AS (
    SELECT DISTINCT website_pageview_id, pageview_url FROM website_pageviews
)
SELECT u.pageview_url AS landing_page,
       count(*) AS sessions,
       count(CASE WHEN s.views = 1 THEN 1 END) AS bounced_sessions,
       CAST(count(CASE WHEN s.views = 1 THEN 1 END) AS DOUBLE) / NULLIF(count(*), 0) AS bounce_rate
FROM per_session s
JOIN urls u ON u.website_pageview_id = s.first_id
GROUP BY 1
