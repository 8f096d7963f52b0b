WITH lines AS (
    SELECT DISTINCT request_id, requested_at, generate_subscripts(product_ids, 1)::INT AS line_no,
        unnest(product_ids) AS product_id
    FROM order_requests
), settings AS (
    SELECT product_id, changed_at, max(update_id) AS update_id, arg_max(new_price, update_id) AS new_price
    FROM product_updates
    WHERE new_price > 0 AND coalesce(new_stock, 0) >= 0
    GROUP BY ALL
)
SELECT request_id, line_no, lines.product_id, price AS list_price,
    coalesce(new_price, price) AS price_in_force, update_id
FROM lines
    JOIN products USING (product_id)
    ASOF LEFT JOIN settings ON settings.product_id = lines.product_id AND changed_at <= requested_at
