-- Load report of the five shop tables: rows read, rejected for a NULL required column, repeated keys,
-- kept rows whose parent is missing, and rows written.
WITH s_ok AS (
    SELECT * FROM website_sessions
    WHERE website_session_id IS NOT NULL AND created_at IS NOT NULL AND user_id IS NOT NULL
      AND is_repeat_session IS NOT NULL AND device_type IS NOT NULL
), p_ok AS (
    SELECT * FROM website_pageviews
    WHERE website_pageview_id IS NOT NULL AND created_at IS NOT NULL AND website_session_id IS NOT NULL
      AND pageview_url IS NOT NULL
), o_ok AS (
    SELECT * FROM shop_orders
    WHERE order_id IS NOT NULL AND created_at IS NOT NULL AND website_session_id IS NOT NULL AND user_id IS NOT NULL
      AND primary_product_id IS NOT NULL AND items_purchased IS NOT NULL AND price_usd IS NOT NULL AND cogs_usd IS NOT NULL
), i_ok AS (
    SELECT * FROM order_items
    WHERE order_item_id IS NOT NULL AND created_at IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL
      AND is_primary_item IS NOT NULL AND price_usd IS NOT NULL AND cogs_usd IS NOT NULL
), r_ok AS (
    SELECT * FROM products
    WHERE product_id IS NOT NULL AND created_at IS NOT NULL AND product_name IS NOT NULL
), counts AS (
    SELECT 'website_sessions' AS table_name,
           (SELECT count(*) FROM website_sessions) AS rows_read,
           (SELECT count(*) FROM website_sessions) - (SELECT count(*) FROM s_ok) AS rejected_rows,
           0 AS orphan_rows,
           (SELECT count(DISTINCT website_session_id) FROM s_ok) AS rows_written
    UNION ALL
    SELECT 'website_pageviews',
           (SELECT count(*) FROM website_pageviews),
           (SELECT count(*) FROM website_pageviews) - (SELECT count(*) FROM p_ok),
           (SELECT count(DISTINCT website_pageview_id) FROM p_ok
             WHERE website_session_id NOT IN (SELECT website_session_id FROM s_ok)),
           (SELECT count(DISTINCT website_pageview_id) FROM p_ok)
    UNION ALL
    SELECT 'shop_orders',
           (SELECT count(*) FROM shop_orders),
           (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM o_ok),
           (SELECT count(DISTINCT order_id) FROM o_ok
             WHERE website_session_id NOT IN (SELECT website_session_id FROM s_ok)),
           (SELECT count(DISTINCT order_id) FROM o_ok)
    UNION ALL
    SELECT 'order_items',
           (SELECT count(*) FROM order_items),
           (SELECT count(*) FROM order_items) - (SELECT count(*) FROM i_ok),
           (SELECT count(DISTINCT order_item_id) FROM i_ok WHERE order_id NOT IN (SELECT order_id FROM o_ok)),
           (SELECT count(DISTINCT order_item_id) FROM i_ok)
    UNION ALL
    SELECT 'products',
           (SELECT count(*) FROM products),
           (SELECT count(*) FROM products) - (SELECT count(*) FROM r_ok),
           0,
           (SELECT count(DISTINCT product_id) FROM r_ok)
)
SELECT table_name,
       CAST(rows_read AS BIGINT) AS rows_read,
       CAST(rejected_rows AS BIGINT) AS rejected_rows,
       CAST(rows_read - rejected_rows - rows_written AS BIGINT) AS duplicate_rows,
       CAST(orphan_rows AS BIGINT) AS orphan_rows,
       CAST(rows_written AS BIGINT) AS rows_written
FROM counts
