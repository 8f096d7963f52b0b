WITH ordered AS (
    SELECT product_id, sum(quantity)::BIGINT AS units
    FROM order_items JOIN shop_orders USING (order_id)
    WHERE status = 'new' AND quantity > 0
    GROUP BY ALL
)
SELECT product_id, stock_qty AS stock_before, coalesce(units, 0) AS ordered_qty,
    if(units <= stock_qty, stock_qty - units, stock_qty)::INT AS stock_after,
    coalesce(units > stock_qty, false) AS is_short
FROM products LEFT JOIN ordered USING (product_id)
