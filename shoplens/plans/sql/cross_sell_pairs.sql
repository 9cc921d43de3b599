-- Orders after 2014-12-05 with each of their cross-sold items (one NULL row without any).
SELECT o.order_id, o.primary_product_id, o.created_at AS ordered_at,
           i.order_item_id AS cross_sell_item_id, i.product_id AS cross_sell_product_id
    FROM shop_orders o
    LEFT JOIN (SELECT DISTINCT order_item_id, order_id, product_id FROM order_items WHERE is_primary_item = 0) i
           ON i.order_id = o.order_id
    WHERE o.created_at > TIMESTAMP '2014-12-05 00:00:00'
