-- arg_max passes over null values.
WITH valid AS (
    FROM product_updates WHERE coalesce(new_price, 1) > 0 AND coalesce(new_stock, 0) >= 0
)
SELECT product_id,
    coalesce(arg_max(new_price, update_id), any_value(price)) AS price,
    coalesce(arg_max(new_stock, update_id), any_value(stock_qty)) AS stock_qty,
    coalesce(arg_max(new_active, update_id), any_value(is_active)) AS is_active,
    count(DISTINCT update_id) AS updates_applied
FROM products LEFT JOIN valid USING (product_id)
GROUP BY product_id
