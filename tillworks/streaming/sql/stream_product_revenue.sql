SELECT date_trunc('month', timezone('UTC', created_at))::DATE AS month, product_id,
    sum(quantity)::BIGINT AS total_qty, sum(quantity::DECIMAL(20, 0) * unit_price) AS revenue
FROM order_items JOIN shop_orders USING (order_id)
WHERE status NOT IN ('cancelled', 'refunded')
GROUP BY ALL
