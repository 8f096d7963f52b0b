WITH pointers(table_name, row_key, pointer) AS (
    SELECT 'categories', category_id::TEXT, ('parent_id', parent_id) FROM categories
    UNION ALL SELECT 'addresses', address_id::TEXT, ('customer_id', customer_id) FROM addresses
    UNION ALL SELECT 'products', product_id::TEXT, unnest([('category_id', category_id), ('brand_id', brand_id)])
        FROM products
    UNION ALL SELECT 'shop_orders', order_id::TEXT,
        unnest([('customer_id', customer_id), ('address_id', address_id), ('promo_id', promo_id)]) FROM shop_orders
    UNION ALL SELECT 'order_items', item_id::TEXT, unnest([('order_id', order_id), ('product_id', product_id)])
        FROM order_items
    UNION ALL SELECT 'reviews', review_id::TEXT, unnest([('customer_id', customer_id), ('product_id', product_id)])
        FROM reviews
    UNION ALL SELECT 'wishlists', concat(customer_id, ':', product_id),
        unnest([('customer_id', customer_id), ('product_id', product_id)]) FROM wishlists
), targets(pointer) AS (
    SELECT unnest([('parent_id', category_id), ('category_id', category_id)]) FROM categories
    UNION ALL SELECT ('brand_id', brand_id) FROM brands
    UNION ALL SELECT ('customer_id', customer_id) FROM customers
    UNION ALL SELECT ('address_id', address_id) FROM addresses
    UNION ALL SELECT ('promo_id', promo_id) FROM promo_codes
    UNION ALL SELECT ('order_id', order_id) FROM shop_orders
    UNION ALL SELECT ('product_id', product_id) FROM products
)
SELECT DISTINCT table_name, pointer[1] AS column_name, row_key, pointer[2] AS missing_id
FROM pointers ANTI JOIN targets USING (pointer)
WHERE pointer[2] IS NOT NULL
