WITH RECURSIVE subtree(top_id, category_id) AS (
    SELECT category_id, category_id FROM categories
    UNION
    SELECT top_id, child.category_id FROM subtree JOIN categories child ON child.parent_id = subtree.category_id
), sold AS (
    SELECT category_id, order_id, quantity::DECIMAL(20, 0) * unit_price AS revenue
    FROM order_items JOIN shop_orders USING (order_id) JOIN products USING (product_id)
    WHERE status NOT IN ('cancelled', 'refunded')
)
SELECT top_id AS category_id, name,
    count(DISTINCT subtree.category_id) AS subtree_size,
    coalesce(sum(revenue) FILTER (subtree.category_id = top_id), 0) AS own_revenue,
    coalesce(sum(revenue), 0) AS subtree_revenue,
    count(DISTINCT order_id) AS subtree_orders
FROM subtree LEFT JOIN sold USING (category_id) JOIN categories ON categories.category_id = top_id
GROUP BY top_id, name
