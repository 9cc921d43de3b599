-- Monthly items per product with refund rate, and revenue and margin net of refunds.
WITH item AS (
    SELECT DISTINCT * FROM order_items
), refund AS (
    SELECT order_item_id, sum(refund_amount_usd) AS amount
    FROM (SELECT DISTINCT * FROM order_item_refunds)
    GROUP BY 1
)
SELECT CAST(year(created_at) AS INTEGER) AS yr, CAST(month(created_at) AS INTEGER) AS mo, product_id,
       count(*) AS items, count(amount) AS refunded_items, CAST(count(amount) AS DOUBLE) / count(*) AS refund_rate,
       CAST(sum(price_usd) AS DECIMAL(22, 2)) AS revenue,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS refunded,
       CAST(sum(price_usd) - coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS net_revenue,
       CAST(sum(price_usd) - sum(cogs_usd) - coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS net_margin
FROM item LEFT JOIN refund USING (order_item_id)
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
