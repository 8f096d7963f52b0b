WITH ranked AS (
    SELECT date_trunc('month', timezone('UTC', shop_orders.created_at))::DATE AS month, category_id, product_id,
        sum(quantity::DECIMAL(20, 0) * unit_price) AS revenue,
        rank() OVER (PARTITION BY month, category_id ORDER BY revenue DESC)::INT AS rank_in_category
    FROM order_items JOIN shop_orders USING (order_id) JOIN products USING (product_id)
    WHERE status NOT IN ('cancelled', 'refunded')
    GROUP BY month, category_id, product_id
)
SELECT ranked.*, earlier.rank_in_category AS prev_rank
FROM ranked
    LEFT JOIN ranked earlier
        ON earlier.product_id = ranked.product_id AND earlier.month = ranked.month - INTERVAL 1 MONTH
WHERE ranked.rank_in_category <= 3
