SELECT update_id, product_id,
    lag(new_price, 1, price) OVER (PARTITION BY product_id ORDER BY update_id) AS old_price, new_price, changed_at
FROM (SELECT DISTINCT * FROM product_updates) JOIN products USING (product_id)
WHERE new_price > 0 AND coalesce(new_stock, 0) >= 0
QUALIFY old_price != new_price
