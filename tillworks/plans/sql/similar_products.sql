WITH bought AS (
    SELECT customer_id, product_id, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM order_items JOIN shop_orders USING (order_id)
    WHERE status NOT IN ('cancelled', 'refunded')
    GROUP BY customer_id, product_id
    QUALIFY buyers >= 5
)
SELECT low.product_id AS product_a_id, high.product_id AS product_b_id, count(*) AS shared_buyers,
    shared_buyers / (low.buyers + high.buyers - shared_buyers) AS similarity
FROM bought low JOIN bought high USING (customer_id)
WHERE low.product_id < high.product_id
GROUP BY product_a_id, product_b_id, low.buyers, high.buyers
HAVING 6 * shared_buyers >= low.buyers + high.buyers
