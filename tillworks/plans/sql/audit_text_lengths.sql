WITH texts(table_name, row_id, field) AS (
    SELECT 'brands', brand_id, unnest([('name', name, 100), ('country', country, 60)]) FROM brands
    UNION ALL SELECT 'categories', category_id, unnest([('name', name, 100), ('slug', slug, 100)]) FROM categories
    UNION ALL SELECT 'promo_codes', promo_id, ('code', code, 30) FROM promo_codes
    UNION ALL SELECT 'customers', customer_id, unnest([
        ('first_name', first_name, 60), ('last_name', last_name, 60), ('email', email, 120), ('phone', phone, 20),
        ('password_hash', password_hash, 256)
    ]) FROM customers
    UNION ALL SELECT 'addresses', address_id, unnest([
        ('city', city, 100), ('street', street, 200), ('building', building, 20), ('apartment', apartment, 20),
        ('postal_code', postal_code, 10)
    ]) FROM addresses
    UNION ALL SELECT 'products', product_id, unnest([('name', name, 200), ('sku', sku, 50)]) FROM products
    UNION ALL SELECT 'shop_orders', order_id, ('status', status, 30) FROM shop_orders
)
SELECT table_name, field[1] AS column_name, row_id, length(field[2])::INT AS actual_length, field[3] AS max_length
FROM texts
WHERE actual_length > max_length
