WITH purged AS (
    SELECT order_id FROM shop_orders WHERE status = 'cancelled' AND created_at < '2025-01-01 00:00:00+00'
)
SELECT 'shop_orders' AS table_name, order_id AS row_id, order_id FROM purged
UNION ALL
SELECT 'order_items', item_id, order_id FROM order_items JOIN purged USING (order_id)
