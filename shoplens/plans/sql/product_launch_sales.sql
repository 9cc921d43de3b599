-- Items, revenue and margin per product by whole calendar months since the product's launch month.
WITH item AS (SELECT DISTINCT * FROM order_items)
SELECT p.product_id, p.product_name,
       CAST((year(i.created_at) * 12 + month(i.created_at)) - (year(p.created_at) * 12 + month(p.created_at)) AS INTEGER) AS months_since_launch,
       count(*) AS items,
       CAST(sum(i.price_usd) AS DECIMAL(22, 2)) AS revenue,
       CAST(sum(i.price_usd - i.cogs_usd) AS DECIMAL(22, 2)) AS margin
FROM item i
JOIN products p ON p.product_id = i.product_id
GROUP BY 1, 2, 3
ORDER BY 1, 3
