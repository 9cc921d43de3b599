-- Weekly gsearch nonbrand sessions per device, 2012-04-15 to 2012-06-09 (both instants inclusive).
SELECT min(CAST(created_at AS DATE)) AS week_start_date,
       count(CASE WHEN device_type = 'desktop' THEN website_session_id END) AS desktop_sessions,
       count(CASE WHEN device_type = 'mobile' THEN website_session_id END) AS mobile_sessions
FROM website_sessions
WHERE created_at BETWEEN TIMESTAMP '2012-04-15 00:00:00' AND TIMESTAMP '2012-06-09 00:00:00'
  AND lower(trim(utm_source)) = 'gsearch'
  AND lower(trim(utm_campaign)) = 'nonbrand'
GROUP BY year(created_at), strftime(created_at, '%U')
ORDER BY 1
