-- Monthly sessions in four channels before 2012-11-27.
SELECT CAST(year(created_at) AS INTEGER) AS yr,
       CAST(month(created_at) AS INTEGER) AS mo,
       count(CASE WHEN lower(trim(utm_source)) = 'gsearch' THEN website_session_id END) AS gsearch_paid_sessions,
       count(CASE WHEN lower(trim(utm_source)) = 'bsearch' THEN website_session_id END) AS bsearch_paid_sessions,
       count(CASE WHEN utm_source IS NULL AND http_referer IS NOT NULL THEN website_session_id END) AS organic_search_sessions,
       count(CASE WHEN utm_source IS NULL AND http_referer IS NULL THEN website_session_id END) AS direct_type_in_sessions
FROM website_sessions
WHERE created_at < TIMESTAMP '2012-11-27 00:00:00'
GROUP BY 1, 2
ORDER BY 1, 2
