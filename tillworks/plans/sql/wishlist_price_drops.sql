WITH latest AS (
    SELECT product_id, arg_max(new_price, update_id) AS new_price
    FROM product_updates
    WHERE new_price > 0 AND coalesce(new_stock, 0) >= 0
    GROUP BY ALL
), unmet AS (
    SELECT customer_id, product_id FROM wishlists
    EXCEPT
    SELECT customer_id, product_id
    FROM order_items JOIN shop_orders USING (order_id)
    WHERE status NOT IN ('cancelled', 'refunded')
)
SELECT customer_id, product_id, email, price AS old_price, new_price,
    ((2000 * ((price - new_price) * 100)::BIGINT + (price * 100)::BIGINT) // (price * 200)::BIGINT * 0.1)::DECIMAL(4, 1)
        AS drop_pct
FROM unmet JOIN latest USING (product_id) JOIN products USING (product_id) JOIN customers USING (customer_id)
WHERE new_price < price AND is_active AND NOT is_deleted
