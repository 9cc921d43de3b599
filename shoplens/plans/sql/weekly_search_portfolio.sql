-- Weekly nonbrand sessions of gsearch and bsearch per device over the whole history, with bsearch as a share of gsearch.
WITH w AS (
    SELECT year(created_at) AS yr, strftime(created_at, '%U') AS wk,
           min(CAST(created_at AS DATE)) AS week_start_date,
           count(CASE WHEN lower(trim(utm_source)) = 'gsearch' AND device_type = 'desktop' THEN 1 END) AS gsearch_desktop_sessions,
           count(CASE WHEN lower(trim(utm_source)) = 'bsearch' AND device_type = 'desktop' THEN 1 END) AS bsearch_desktop_sessions,
           count(CASE WHEN lower(trim(utm_source)) = 'gsearch' AND device_type = 'mobile' THEN 1 END) AS gsearch_mobile_sessions,
           count(CASE WHEN lower(trim(utm_source)) = 'bsearch' AND device_type = 'mobile' THEN 1 END) AS bsearch_mobile_sessions
    FROM website_sessions
    WHERE lower(trim(utm_campaign)) = 'nonbrand'
      AND lower(trim(utm_source)) IN ('gsearch', 'bsearch')
    GROUP BY 1, 2
)
SELECT week_start_date,
       gsearch_desktop_sessions, bsearch_desktop_sessions, gsearch_mobile_sessions, bsearch_mobile_sessions,
       CAST(bsearch_desktop_sessions AS DOUBLE) / NULLIF(gsearch_desktop_sessions, 0) AS bsearch_pct_of_gsearch_desktop,
       CAST(bsearch_mobile_sessions AS DOUBLE) / NULLIF(gsearch_mobile_sessions, 0) AS bsearch_pct_of_gsearch_mobile
FROM w
ORDER BY yr, wk
