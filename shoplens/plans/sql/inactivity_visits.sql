-- Visits of each session: a view more than 30 minutes after the one before begins a new one.
WITH views AS (
    SELECT DISTINCT website_session_id, website_pageview_id, created_at, pageview_url FROM website_pageviews
), flagged AS (
    SELECT *, created_at > lag(created_at) OVER w + INTERVAL 30 MINUTE AS begins
    FROM views
    WINDOW w AS (PARTITION BY website_session_id ORDER BY created_at, website_pageview_id)
), numbered AS (
    SELECT *, 1 + count(*) FILTER (begins) OVER (
        PARTITION BY website_session_id ORDER BY created_at, website_pageview_id
    ) AS visit_no
    FROM flagged
)
SELECT website_session_id, visit_no, min(created_at) AS started_at, max(created_at) AS ended_at,
       first(pageview_url ORDER BY created_at, website_pageview_id) AS landing_page,
       last(pageview_url ORDER BY created_at, website_pageview_id) AS exit_page,
       count(*) AS pageviews
FROM numbered
GROUP BY 1, 2
