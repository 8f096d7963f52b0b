WITH earned AS (
    SELECT product_id, sum(quantity::DECIMAL(20, 0) * unit_price) AS revenue, (revenue * 100)::HUGEINT AS part
    FROM order_items
    WHERE order_id IN (SELECT order_id FROM shop_orders WHERE status NOT IN ('cancelled', 'refunded'))
    GROUP BY product_id
), placed AS (
    SELECT category_id, categories.name AS category, product_id, products.name AS product, revenue, part,
        nullif(sum(part) OVER (PARTITION BY category_id), 0) AS whole
    FROM earned JOIN products USING (product_id) JOIN categories USING (category_id)
)
SELECT * EXCLUDE (part, whole),
    (sign(part) * sign(whole) * ((20000 * abs(part) + abs(whole)) // (2 * abs(whole))))::DECIMAL(35, 0) * 0.01
        AS pct_of_category
FROM placed
