-- Weekly (Sunday-first) gsearch nonbrand sessions before 2012-05-10.
SELECT CAST(year(created_at) AS INTEGER) AS yr,
       CAST(strftime(created_at, '%U') AS INTEGER) AS wk,
       min(CAST(created_at AS DATE)) AS week_start_date,
       count(*) AS sessions
FROM website_sessions
WHERE created_at < TIMESTAMP '2012-05-10 00:00:00'
  AND lower(trim(utm_source)) = 'gsearch'
  AND lower(trim(utm_campaign)) = 'nonbrand'
GROUP BY 1, 2
ORDER BY 1, 2
