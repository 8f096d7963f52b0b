WITH judged AS (
    SELECT cancellation_id, order_id, promo_id, CASE
        WHEN status IS NULL THEN 'unknown_order'
        WHEN status = 'cancelled' THEN 'already_cancelled'
        WHEN status NOT IN ('new', 'confirmed', 'processing') THEN 'not_cancellable'
        WHEN row_number() OVER (PARTITION BY order_id ORDER BY cancellation_id) > 1 THEN 'already_cancelled'
        ELSE 'cancelled' END AS outcome
    FROM (SELECT DISTINCT cancellation_id, order_id FROM order_cancellations) LEFT JOIN shop_orders USING (order_id)
), cancelled AS (
    SELECT order_id, promo_id FROM judged WHERE outcome = 'cancelled'
)
SELECT 'order_cancellations' AS table_name, cancellation_id AS row_id, outcome, NULL::BIGINT AS old_value, NULL::BIGINT AS new_value
FROM judged
UNION ALL
SELECT 'products', product_id, 'restored', stock_qty, (stock_qty + sum(quantity))::BIGINT
FROM cancelled JOIN order_items USING (order_id) JOIN products USING (product_id)
WHERE quantity > 0 GROUP BY product_id, stock_qty
UNION ALL
SELECT 'promo_codes', promo_id, 'restored', times_used, greatest(times_used - count(*), 0)
FROM cancelled JOIN promo_codes USING (promo_id) WHERE discount_pct > 0 GROUP BY promo_id, times_used
