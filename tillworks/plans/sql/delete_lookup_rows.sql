WITH old_brands AS (
    SELECT brand_id FROM brands WHERE country IS NULL
), old_codes AS (
    SELECT promo_id FROM promo_codes WHERE valid_until < '2025-01-01'
), bare AS (
    SELECT category_id FROM categories ANTI JOIN products USING (category_id)
)
SELECT 'brands' AS table_name, brand_id AS row_id, 'deleted' AS action, NULL::BIGINT AS old_reference FROM old_brands
UNION ALL SELECT 'promo_codes', promo_id, 'deleted', NULL FROM old_codes
UNION ALL SELECT 'categories', category_id, 'deleted', NULL FROM bare
UNION ALL SELECT 'products', product_id, 'set_null', brand_id FROM products JOIN old_brands USING (brand_id)
UNION ALL SELECT 'shop_orders', order_id, 'set_null', promo_id FROM shop_orders JOIN old_codes USING (promo_id)
UNION ALL SELECT 'categories', category_id, 'set_null', parent_id
    FROM categories ANTI JOIN bare USING (category_id) WHERE parent_id IN (FROM bare)
