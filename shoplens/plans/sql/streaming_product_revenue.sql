-- Monthly distinct items, revenue and margin per product over all order items.
WITH item AS (SELECT DISTINCT * FROM order_items)
SELECT CAST(year(created_at) AS INTEGER) AS yr,
       CAST(month(created_at) AS INTEGER) AS mo,
       product_id,
       count(*) AS items,
       CAST(sum(price_usd) AS DECIMAL(22, 2)) AS revenue,
       CAST(sum(price_usd - cogs_usd) AS DECIMAL(22, 2)) AS margin
FROM item
GROUP BY 1, 2, 3
