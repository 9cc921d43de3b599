-- Sessions per cleaned source and campaign and exact referer, before 2012-04-12, largest first.
SELECT lower(trim(utm_source)) AS utm_source,
       lower(trim(utm_campaign)) AS utm_campaign,
       http_referer,
       count(*) AS sessions
FROM website_sessions
WHERE created_at < TIMESTAMP '2012-04-12 00:00:00'
GROUP BY 1, 2, 3
ORDER BY sessions DESC, utm_source NULLS FIRST, utm_campaign NULLS FIRST, http_referer NULLS FIRST
