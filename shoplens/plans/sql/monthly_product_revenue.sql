-- Monthly revenue and margin of products 1 to 4 and of all items (repeated item rows once).
WITH item AS (SELECT DISTINCT * FROM order_items)
SELECT CAST(year(created_at) AS INTEGER) AS yr,
       CAST(month(created_at) AS INTEGER) AS mo,
       CAST(sum(CASE WHEN product_id = 1 THEN price_usd END) AS DECIMAL(22, 2)) AS p1_rev,
       CAST(sum(CASE WHEN product_id = 1 THEN price_usd - cogs_usd END) AS DECIMAL(22, 2)) AS p1_marg,
       CAST(sum(CASE WHEN product_id = 2 THEN price_usd END) AS DECIMAL(22, 2)) AS p2_rev,
       CAST(sum(CASE WHEN product_id = 2 THEN price_usd - cogs_usd END) AS DECIMAL(22, 2)) AS p2_marg,
       CAST(sum(CASE WHEN product_id = 3 THEN price_usd END) AS DECIMAL(22, 2)) AS p3_rev,
       CAST(sum(CASE WHEN product_id = 3 THEN price_usd - cogs_usd END) AS DECIMAL(22, 2)) AS p3_marg,
       CAST(sum(CASE WHEN product_id = 4 THEN price_usd END) AS DECIMAL(22, 2)) AS p4_rev,
       CAST(sum(CASE WHEN product_id = 4 THEN price_usd - cogs_usd END) AS DECIMAL(22, 2)) AS p4_marg,
       CAST(sum(price_usd) AS DECIMAL(22, 2)) AS total_revenue,
       CAST(sum(price_usd - cogs_usd) AS DECIMAL(22, 2)) AS total_margin
FROM item
GROUP BY 1, 2
ORDER BY 1, 2
