WITH nulls AS (
    SELECT 'brands' AS table_name, brand_id::TEXT AS row_key, COLUMNS(* EXCLUDE country) IS NULL FROM brands
    UNION ALL BY NAME
    SELECT 'categories' AS table_name, category_id::TEXT AS row_key, COLUMNS(* EXCLUDE parent_id) IS NULL
    FROM categories
    UNION ALL BY NAME
    SELECT 'promo_codes' AS table_name, promo_id::TEXT AS row_key, COLUMNS(* EXCLUDE max_uses) IS NULL FROM promo_codes
    UNION ALL BY NAME
    SELECT 'customers' AS table_name, customer_id::TEXT AS row_key, COLUMNS(* EXCLUDE phone) IS NULL FROM customers
    UNION ALL BY NAME
    SELECT 'addresses' AS table_name, address_id::TEXT AS row_key, COLUMNS(* EXCLUDE apartment) IS NULL FROM addresses
    UNION ALL BY NAME
    SELECT 'products' AS table_name, product_id::TEXT AS row_key,
        COLUMNS(* EXCLUDE (description, brand_id, weight_kg)) IS NULL
    FROM products
    UNION ALL BY NAME
    SELECT 'shop_orders' AS table_name, order_id::TEXT AS row_key,
        COLUMNS(* EXCLUDE (address_id, promo_id, shipped_at, delivered_at)) IS NULL
    FROM shop_orders
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, item_id::TEXT AS row_key, COLUMNS(*) IS NULL FROM order_items
    UNION ALL BY NAME
    SELECT 'reviews' AS table_name, review_id::TEXT AS row_key, COLUMNS(* EXCLUDE comment) IS NULL FROM reviews
    UNION ALL BY NAME
    SELECT 'wishlists' AS table_name, concat(customer_id, ':', product_id) AS row_key, COLUMNS(*) IS NULL FROM wishlists
)
SELECT table_name, column_name, row_key, count(*) AS row_count
FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (table_name, row_key)) INTO NAME column_name VALUE is_null)
WHERE is_null
GROUP BY ALL
