-- Visitors per page, and how many of them did not see each other page, over all days.
WITH seen AS (
    SELECT DISTINCT split_part(pageview_url, '?', 1) AS page, user_id
    FROM website_pageviews JOIN website_sessions USING (website_session_id)
), pages AS (
    SELECT page, count(*) AS visitors FROM seen GROUP BY 1
), both_seen AS (
    SELECT a.page, b.page AS other_page, count(*) AS visitors FROM seen a JOIN seen b USING (user_id) GROUP BY 1, 2
)
SELECT p.page,
       o.page AS other_page,
       CAST(p.visitors AS DOUBLE) AS visitors,
       CAST(p.visitors - coalesce(b.visitors, 0) AS DOUBLE) AS without_other
FROM pages p
JOIN pages o ON o.page <> p.page
LEFT JOIN both_seen b ON b.page = p.page AND b.other_page = o.page
