SELECT 'promo_codes' AS table_name, 'discount_pct' AS rule, promo_id AS row_id
FROM promo_codes WHERE discount_pct <= 0 OR discount_pct > 100
UNION SELECT 'promo_codes', 'valid_until', promo_id FROM promo_codes WHERE valid_until < valid_from
UNION SELECT 'products', 'price', product_id FROM products WHERE price <= 0
UNION SELECT 'products', 'stock_qty', product_id FROM products WHERE stock_qty < 0
UNION SELECT 'shop_orders', 'status', order_id FROM shop_orders
    WHERE status NOT IN ('new', 'confirmed', 'processing', 'shipped', 'delivered', 'cancelled', 'refunded')
UNION SELECT 'order_items', 'quantity', item_id FROM order_items WHERE quantity < 1
UNION SELECT 'reviews', 'rating', review_id FROM reviews WHERE rating < 1 OR rating > 5
