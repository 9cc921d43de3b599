-- Per primary product: orders after 2014-12-05 and how many add each product as a cross-sell.
WITH pairs AS (
    SELECT o.order_id, o.primary_product_id, o.created_at AS ordered_at,
           i.order_item_id AS cross_sell_item_id, i.product_id AS cross_sell_product_id
    FROM shop_orders o
    LEFT JOIN (SELECT DISTINCT order_item_id, order_id, product_id FROM order_items WHERE is_primary_item = 0) i
           ON i.order_id = o.order_id
    WHERE o.created_at > TIMESTAMP '2014-12-05 00:00:00'
), counts AS (
    SELECT primary_product_id,
           count(DISTINCT order_id) AS total_orders,
           count(DISTINCT CASE WHEN cross_sell_product_id = 1 THEN order_id END) AS xsold_p1,
           count(DISTINCT CASE WHEN cross_sell_product_id = 2 THEN order_id END) AS xsold_p2,
           count(DISTINCT CASE WHEN cross_sell_product_id = 3 THEN order_id END) AS xsold_p3,
           count(DISTINCT CASE WHEN cross_sell_product_id = 4 THEN order_id END) AS xsold_p4
    FROM pairs
    GROUP BY 1
)
SELECT primary_product_id, total_orders, xsold_p1, xsold_p2, xsold_p3, xsold_p4,
       CAST(xsold_p1 AS DOUBLE) / NULLIF(total_orders, 0) AS p1_xsell_rt,
       CAST(xsold_p2 AS DOUBLE) / NULLIF(total_orders, 0) AS p2_xsell_rt,
       CAST(xsold_p3 AS DOUBLE) / NULLIF(total_orders, 0) AS p3_xsell_rt,
       CAST(xsold_p4 AS DOUBLE) / NULLIF(total_orders, 0) AS p4_xsell_rt
FROM counts
ORDER BY 1
