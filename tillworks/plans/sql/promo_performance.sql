WITH counted AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at, order_id) AS nth
    FROM shop_orders
    WHERE status NOT IN ('cancelled', 'refunded')
), lines AS (
    SELECT order_id, sum(quantity::DECIMAL(20, 0) * unit_price) AS gross FROM order_items GROUP BY ALL
)
SELECT promo_id, code, count(order_id) AS orders_count, count(DISTINCT customer_id) AS buyers,
    count(*) FILTER (nth = 1) AS first_orders,
    coalesce(sum(gross), 0) AS gross_revenue,
    coalesce(sum(total_amount), 0) AS net_revenue,
    count(*) FILTER (timezone('UTC', created_at)::DATE NOT BETWEEN valid_from AND valid_until) AS outside_dates
FROM promo_codes LEFT JOIN counted USING (promo_id) LEFT JOIN lines USING (order_id)
GROUP BY ALL
