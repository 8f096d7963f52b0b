SELECT product_id, name AS product_name, sum(quantity)::BIGINT AS total_qty,
    sum(quantity::DECIMAL(20, 0) * unit_price) AS revenue
FROM order_items JOIN products USING (product_id)
WHERE order_id IN (
    SELECT order_id
    FROM shop_orders
    WHERE status NOT IN ('cancelled', 'refunded')
        AND created_at >= '2025-07-01 00:00:00+00' AND created_at < '2025-10-01 00:00:00+00'
)
GROUP BY ALL
ORDER BY revenue DESC, product_id
LIMIT 10
