-- Earliest time, earliest date and lowest view id of /lander-1, each taken independently.
SELECT min(created_at) AS first_created_at,
       min(CAST(created_at AS DATE)) AS first_date,
       min(website_pageview_id) AS first_pageview_id
FROM website_pageviews
WHERE pageview_url = '/lander-1'
