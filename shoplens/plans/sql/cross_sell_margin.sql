-- Monthly orders per primary product with the items, revenue and margin of their cross-sold items.
WITH items AS (
    SELECT DISTINCT order_item_id, order_id, price_usd, cogs_usd
    FROM order_items
    WHERE is_primary_item = 0
), per_order AS (
    SELECT order_id, count(*) AS n_items, sum(price_usd) AS item_revenue, sum(price_usd - cogs_usd) AS item_margin
    FROM items
    GROUP BY 1
)
SELECT CAST(year(o.created_at) AS INTEGER) AS yr,
       CAST(month(o.created_at) AS INTEGER) AS mo,
       o.primary_product_id,
       count(*) AS orders,
       coalesce(sum(p.n_items), 0) AS cross_sold_items,
       CAST(coalesce(sum(p.item_revenue), 0) AS DECIMAL(22, 2)) AS cross_sell_revenue,
       CAST(coalesce(sum(p.item_margin), 0) AS DECIMAL(22, 2)) AS cross_sell_margin,
       CAST(coalesce(sum(p.item_margin), 0) AS DOUBLE) / NULLIF(count(*), 0) AS cross_sell_margin_per_order
FROM shop_orders o
LEFT JOIN per_order p ON p.order_id = o.order_id
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
