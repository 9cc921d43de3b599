-- Monthly ad cost, sessions, orders and revenue per paid source, campaign and device.
WITH buys AS (
    SELECT website_session_id, count(*) AS orders, sum(price_usd) AS revenue FROM shop_orders GROUP BY 1
), visits AS (
    SELECT year(created_at) AS yr, month(created_at) AS mo, lower(trim(utm_source)) AS utm_source,
           lower(trim(utm_campaign)) AS utm_campaign, device_type,
           count(*) AS sessions, sum(orders) AS orders, sum(revenue) AS revenue
    FROM website_sessions LEFT JOIN buys USING (website_session_id)
    WHERE utm_source IS NOT NULL
    GROUP BY ALL
), costs AS (
    SELECT year(created_at) AS yr, month(created_at) AS mo, lower(trim(utm_source)) AS utm_source,
           lower(trim(utm_campaign)) AS utm_campaign, device_type, sum(cost_usd) AS spend
    FROM ad_spend
    GROUP BY ALL
), both_sides AS (
    SELECT coalesce(v.yr, c.yr) AS yr, coalesce(v.mo, c.mo) AS mo, coalesce(v.utm_source, c.utm_source) AS utm_source,
           coalesce(v.utm_campaign, c.utm_campaign) AS utm_campaign, coalesce(v.device_type, c.device_type) AS device_type,
           coalesce(spend, 0) AS spend, coalesce(sessions, 0) AS sessions, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue
    FROM visits v
    FULL JOIN costs c ON c.yr = v.yr AND c.mo = v.mo AND c.utm_source = v.utm_source
        AND c.utm_campaign IS NOT DISTINCT FROM v.utm_campaign AND c.device_type = v.device_type
)
SELECT CAST(yr AS INTEGER) AS yr, CAST(mo AS INTEGER) AS mo, utm_source, utm_campaign, device_type,
       CAST(spend AS DECIMAL(22, 2)) AS spend, sessions, CAST(orders AS BIGINT) AS orders, CAST(revenue AS DECIMAL(22, 2)) AS revenue,
       CAST(spend AS DOUBLE) / NULLIF(orders, 0) AS cost_per_order,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(spend AS DOUBLE), 0) AS return_on_spend
FROM both_sides
ORDER BY ALL NULLS FIRST
