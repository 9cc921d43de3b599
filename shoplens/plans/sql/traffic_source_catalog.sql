-- Distinct cleaned attribution triples before 2012-11-27.
SELECT DISTINCT lower(trim(utm_source)) AS utm_source,
       lower(trim(utm_campaign)) AS utm_campaign,
       http_referer
FROM website_sessions
WHERE created_at < TIMESTAMP '2012-11-27 00:00:00'
