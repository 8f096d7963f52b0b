-- A rank is one more than the number of products of the category that earned more.
WITH earned AS (
    SELECT product_id, sum(quantity::DECIMAL(20, 0) * unit_price) AS revenue
    FROM order_items
    WHERE order_id IN (SELECT order_id FROM shop_orders WHERE status NOT IN ('cancelled', 'refunded'))
    GROUP BY ALL
), placed AS (
    SELECT category_id, categories.name AS category, product_id, products.name AS product, revenue
    FROM earned JOIN products USING (product_id) JOIN categories USING (category_id)
)
SELECT *, (
    SELECT 1 + count(*) FROM placed rival
    WHERE rival.category_id = placed.category_id AND rival.revenue > placed.revenue
)::INT AS rank_in_category
FROM placed
