-- Returning visitors, orders and revenue so far of each monthly cohort of new visitors.
WITH visits AS (
    SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS month,
           CAST(date_trunc('month', min(created_at) OVER (PARTITION BY user_id)) AS DATE) AS cohort
    FROM website_sessions
), buys AS (
    SELECT website_session_id, count(*) AS orders, sum(price_usd) AS revenue FROM shop_orders GROUP BY 1
), months AS (
    SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
           count(DISTINCT user_id) AS active_visitors,
           CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(22, 2)) AS revenue
    FROM visits LEFT JOIN buys USING (website_session_id)
    GROUP BY ALL
), sizes AS (
    SELECT cohort, count(DISTINCT user_id) AS cohort_visitors FROM visits GROUP BY 1
)
SELECT CAST(year(cohort) AS INTEGER) AS cohort_yr, CAST(month(cohort) AS INTEGER) AS cohort_mo, months_since,
       cohort_visitors, active_visitors, CAST(active_visitors AS DOUBLE) / cohort_visitors AS retention_rate,
       orders, revenue,
       CAST((SELECT sum(e.revenue) FROM months e WHERE e.cohort = m.cohort AND e.months_since <= m.months_since) AS DOUBLE)
           / cohort_visitors AS revenue_per_visitor_to_date
FROM months m JOIN sizes USING (cohort)
ORDER BY 1, 2, 3
