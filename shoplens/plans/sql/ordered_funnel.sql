-- Monthly sessions that reach each checkout step after all earlier ones, in the order of view ids.
WITH RECURSIVE step_urls(step_no, url) AS (
    VALUES (1, '/products'),
           (2, '/the-original-plush-otter'), (2, '/the-sweetheart-fox'), (2, '/the-birthday-panda'), (2, '/the-pocket-koala'),
           (3, '/cart'), (4, '/shipping'), (5, '/billing'), (5, '/billing-2'), (6, '/thank-you-for-your-order')
), names(step_no, step) AS (
    VALUES (0, 'landing'), (1, 'products'), (2, 'detail'), (3, 'cart'), (4, 'shipping'), (5, 'billing'), (6, 'thankyou')
), seen AS (
    SELECT DISTINCT website_session_id, website_pageview_id, step_no
    FROM website_pageviews JOIN step_urls ON url = pageview_url
), reached(website_session_id, step_no, at_id) AS (
    SELECT DISTINCT website_session_id, 0, CAST(-1 AS BIGINT) FROM website_pageviews
    UNION ALL
    SELECT r.website_session_id, r.step_no + 1,
           (SELECT min(s.website_pageview_id) FROM seen s
            WHERE s.website_session_id = r.website_session_id AND s.step_no = r.step_no + 1 AND s.website_pageview_id > r.at_id)
    FROM reached r
    WHERE r.step_no < 6 AND r.at_id IS NOT NULL
), months AS (
    SELECT website_session_id, min_by(created_at, website_pageview_id) AS landed_at
    FROM website_pageviews GROUP BY 1
), counts AS (
    SELECT year(m.landed_at) AS yr, month(m.landed_at) AS mo, n.step_no, n.step,
           count(r.at_id) AS sessions
    FROM months m
    CROSS JOIN names n
    LEFT JOIN reached r ON r.website_session_id = m.website_session_id AND r.step_no = n.step_no
    GROUP BY ALL
)
SELECT CAST(yr AS INTEGER) AS yr, CAST(mo AS INTEGER) AS mo, step_no, step, sessions,
       CAST(sessions AS DOUBLE) / NULLIF(lag(sessions) OVER (PARTITION BY yr, mo ORDER BY step_no), 0) AS click_rate
FROM counts
ORDER BY 1, 2, 3
