WITH RECURSIVE descent(category_id, names) AS (
    SELECT category_id, [name] FROM categories WHERE parent_id IS NULL
    UNION ALL
    SELECT child.category_id, list_append(names, child.name)
    FROM descent JOIN categories child ON child.parent_id = descent.category_id
)
SELECT item_id, order_id, date_trunc('month', timezone('UTC', shop_orders.created_at))::DATE AS order_month,
    shop_orders.customer_id, product_id, products.name AS product_name, brands.name AS brand,
    array_to_string(names, ' → ') AS category_path, city, code AS promo_code, quantity,
    (quantity::DECIMAL(20, 0) * unit_price)::DECIMAL(38, 2) AS line_revenue
FROM order_items
    JOIN shop_orders USING (order_id)
    LEFT JOIN products USING (product_id)
    LEFT JOIN brands USING (brand_id)
    LEFT JOIN descent USING (category_id)
    LEFT JOIN addresses USING (address_id)
    LEFT JOIN promo_codes USING (promo_id)
WHERE status NOT IN ('cancelled', 'refunded')
