-- Each billing-test view (before 2012-11-10, at or after the first /billing-2 view) with every view of its session.
WITH cut AS (
    SELECT min(website_pageview_id) AS cut_id FROM website_pageviews WHERE pageview_url = '/billing-2'
), anchor AS (
    SELECT DISTINCT website_session_id, website_pageview_id, created_at, pageview_url
    FROM website_pageviews
    WHERE created_at < TIMESTAMP '2012-11-10 00:00:00'
      AND pageview_url IN ('/billing', '/billing-2')
      AND website_pageview_id >= (SELECT cut_id FROM cut)
), other AS (
    SELECT DISTINCT website_session_id, website_pageview_id, pageview_url FROM website_pageviews
), pairs AS (
    SELECT a.website_session_id, a.website_pageview_id, a.created_at, a.pageview_url,
           o.website_pageview_id AS other_pageview_id, o.pageview_url AS other_url,
           CASE WHEN o.pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END AS thankyou
    FROM anchor a
    JOIN other o ON o.website_session_id = a.website_session_id
)
SELECT * FROM pairs
