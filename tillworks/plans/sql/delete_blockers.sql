SELECT 'customers' AS table_name, customer_id AS row_id, 'shop_orders' AS child_table, count(*) AS child_rows
FROM customers JOIN shop_orders USING (customer_id) WHERE is_deleted GROUP BY customer_id
UNION ALL
SELECT 'products', product_id, 'order_items', count(*)
FROM products JOIN order_items USING (product_id) WHERE NOT is_active GROUP BY product_id
UNION ALL
SELECT 'categories', category_id, 'products', count(*)
FROM categories JOIN products USING (category_id)
WHERE NOT EXISTS (FROM categories child WHERE child.parent_id = categories.category_id)
GROUP BY category_id
