WITH held(table_name, key_columns, key_value) AS (
    SELECT 'brands', 'brand_id', brand_id::TEXT FROM brands
    UNION ALL SELECT 'brands', 'name', name FROM brands
    UNION ALL SELECT 'categories', 'category_id', category_id::TEXT FROM categories
    UNION ALL SELECT 'categories', 'slug', slug FROM categories
    UNION ALL SELECT 'promo_codes', 'promo_id', promo_id::TEXT FROM promo_codes
    UNION ALL SELECT 'promo_codes', 'code', code FROM promo_codes
    UNION ALL SELECT 'customers', 'customer_id', customer_id::TEXT FROM customers
    UNION ALL SELECT 'customers', 'email', email FROM customers
    UNION ALL SELECT 'addresses', 'address_id', address_id::TEXT FROM addresses
    UNION ALL SELECT 'products', 'product_id', product_id::TEXT FROM products
    UNION ALL SELECT 'products', 'sku', sku FROM products
    UNION ALL SELECT 'shop_orders', 'order_id', order_id::TEXT FROM shop_orders
    UNION ALL SELECT 'order_items', 'item_id', item_id::TEXT FROM order_items
    UNION ALL SELECT 'reviews', 'review_id', review_id::TEXT FROM reviews
    UNION ALL SELECT 'reviews', 'product_id,customer_id', product_id || ':' || customer_id FROM reviews
    UNION ALL SELECT 'wishlists', 'customer_id,product_id', customer_id || ':' || product_id FROM wishlists
)
SELECT table_name, key_columns, key_value, count(key_value) AS row_count
FROM held
GROUP BY ALL
HAVING row_count > 1
