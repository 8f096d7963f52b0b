WITH ranked AS (
    SELECT product_id, sum(quantity::DECIMAL(20, 0) * unit_price) AS revenue,
        row_number() OVER best_first AS position,
        (sum(revenue) OVER best_first * 100)::HUGEINT AS reached,
        (sum(revenue) OVER () * 100)::HUGEINT AS whole
    FROM order_items JOIN shop_orders USING (order_id) SEMI JOIN products USING (product_id)
    WHERE status NOT IN ('cancelled', 'refunded')
    GROUP BY product_id
    HAVING revenue > 0
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, position,
    (((20000 * reached + whole) // (2 * whole))::INT * 0.01)::DECIMAL(5, 2) AS cumulative_pct,
    CASE
        WHEN 5 * (reached - (revenue * 100)::HUGEINT) < 4 * whole THEN 'A'
        WHEN 20 * (reached - (revenue * 100)::HUGEINT) < 19 * whole THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
