WITH sold AS (
    SELECT product_id, sum(quantity)::BIGINT AS units
    FROM order_items JOIN shop_orders USING (order_id)
    WHERE status NOT IN ('cancelled', 'refunded') AND quantity > 0
        AND timezone('UTC', created_at)::DATE BETWEEN '2025-12-04' AND '2025-12-31'
    GROUP BY ALL
), lines AS (
    SELECT unnest(product_ids) AS product_id, unnest(quantities) AS quantity
    FROM (SELECT DISTINCT * FROM order_requests WHERE len(product_ids) = len(quantities))
), waiting AS (
    SELECT product_id, sum(quantity)::BIGINT AS asked FROM lines WHERE quantity > 0 GROUP BY ALL
)
SELECT product_id, stock_qty, coalesce(units, 0) AS units_28d,
    ((560 * greatest(stock_qty, 0)::BIGINT + units) // (2 * units) * 0.1)::DECIMAL(38, 1) AS days_of_cover,
    coalesce(asked, 0) AS requested_qty,
    greatest(requested_qty - greatest(stock_qty, 0), 0) AS shortfall
FROM products LEFT JOIN sold USING (product_id) LEFT JOIN waiting USING (product_id)
WHERE is_active
