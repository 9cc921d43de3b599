-- Landings per landing URL and channel label (first rule wins) and the one-view bounce rate, over all views.
WITH first_view AS (
    SELECT website_session_id, min(website_pageview_id) AS first_id
    FROM website_pageviews
    GROUP BY 1
), landing AS (
    SELECT DISTINCT f.website_session_id, p.pageview_url AS landing_page
    FROM first_view f
    JOIN website_pageviews p ON p.website_pageview_id = f.first_id
), depth AS (
    SELECT l.website_session_id, l.landing_page, count(DISTINCT p.website_pageview_id) AS views
    FROM landing l
    JOIN website_pageviews p ON p.website_session_id = l.website_session_id
    GROUP BY 1, 2
)
SELECT d.landing_page,
       CASE WHEN s.website_session_id IS NULL THEN NULL
            WHEN s.utm_source IS NOT NULL AND lower(trim(s.utm_campaign)) = 'nonbrand' THEN 'paid_nonbrand'
            WHEN s.utm_source IS NOT NULL AND lower(trim(s.utm_campaign)) = 'brand' THEN 'paid_brand'
            WHEN s.utm_source IS NOT NULL THEN 'paid_other'
            WHEN s.http_referer IS NOT NULL THEN 'organic_search'
            ELSE 'direct_type_in' END AS channel,
       count(*) AS sessions,
       count(CASE WHEN d.views = 1 THEN 1 END) AS bounced_sessions,
       CAST(count(CASE WHEN d.views = 1 THEN 1 END) AS DOUBLE) / NULLIF(count(*), 0) AS bounce_rate
FROM depth d
LEFT JOIN website_sessions s ON s.website_session_id = d.website_session_id
GROUP BY 1, 2
ORDER BY 1, 2 NULLS FIRST
