WITH closed AS (
    SELECT customer_id FROM customers ANTI JOIN shop_orders USING (customer_id) WHERE is_deleted
), homes AS (
    SELECT address_id FROM addresses JOIN closed USING (customer_id)
), affected(table_name, row_key) AS (
    SELECT 'customers', customer_id::TEXT FROM closed
    UNION ALL SELECT 'addresses', address_id::TEXT FROM homes
    UNION ALL SELECT 'shop_orders', order_id::TEXT FROM shop_orders JOIN homes USING (address_id)
    UNION ALL SELECT 'reviews', review_id::TEXT FROM reviews JOIN closed USING (customer_id)
    UNION ALL SELECT 'wishlists', concat(customer_id, ':', product_id) FROM wishlists JOIN closed USING (customer_id)
)
SELECT table_name, row_key, if(table_name = 'shop_orders', 'set_null', 'deleted') AS action, count(*) AS row_count
FROM affected
GROUP BY ALL
