WITH withdrawn AS (
    SELECT product_id FROM products ANTI JOIN order_items USING (product_id) WHERE NOT is_active
), affected(table_name, row_key) AS (
    SELECT 'products', product_id::TEXT FROM withdrawn
    UNION ALL SELECT 'reviews', review_id::TEXT FROM reviews JOIN withdrawn USING (product_id)
    UNION ALL SELECT 'wishlists', concat(customer_id, ':', product_id) FROM wishlists JOIN withdrawn USING (product_id)
)
SELECT table_name, row_key, count(*) AS row_count FROM affected GROUP BY ALL
