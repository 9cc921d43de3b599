-- Monthly orders per primary product, cross-sold orders, distinct items and revenue.
WITH by_order AS (
    SELECT CAST(year(created_at) AS INTEGER) AS yr,
           CAST(month(created_at) AS INTEGER) AS mo,
           primary_product_id,
           count(*) AS orders,
           CAST(sum(price_usd) AS DECIMAL(22, 2)) AS revenue
    FROM shop_orders
    GROUP BY 1, 2, 3
), by_item AS (
    SELECT CAST(year(o.created_at) AS INTEGER) AS yr,
           CAST(month(o.created_at) AS INTEGER) AS mo,
           o.primary_product_id,
           count(DISTINCT CASE WHEN i.is_primary_item = 0 THEN o.order_id END) AS cross_sold_orders,
           count(DISTINCT i.order_item_id) AS items
    FROM shop_orders o
    LEFT JOIN order_items i ON i.order_id = o.order_id
    GROUP BY 1, 2, 3
)
SELECT b.yr, b.mo, b.primary_product_id, b.orders, i.cross_sold_orders,
       CAST(i.cross_sold_orders AS DOUBLE) / NULLIF(b.orders, 0) AS cross_sell_rate,
       i.items, b.revenue
FROM by_order b
JOIN by_item i ON i.yr = b.yr AND i.mo = b.mo AND i.primary_product_id = b.primary_product_id
ORDER BY 1, 2, 3
