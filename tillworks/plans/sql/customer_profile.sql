WITH counted AS (
    SELECT *, timezone('UTC', created_at)::DATE AS day,
        day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap
    FROM shop_orders
    WHERE status NOT IN ('cancelled', 'refunded')
), favourites AS (
    SELECT customer_id, category_id AS top_category_id
    FROM counted JOIN order_items USING (order_id) JOIN products USING (product_id)
    GROUP BY customer_id, category_id
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY sum(quantity::DECIMAL(20, 0) * unit_price) DESC, category_id
    ) = 1
), figures AS (
    SELECT customer_id, count(order_id) AS orders_count, coalesce(sum(total_amount), 0) AS total_spent,
        max(gap)::INT AS longest_gap_days, top_category_id
    FROM customers LEFT JOIN counted USING (customer_id) LEFT JOIN favourites USING (customer_id)
    WHERE NOT is_deleted
    GROUP BY ALL
)
SELECT *,
    (SELECT count(DISTINCT product_id) FROM reviews WHERE customer_id = figures.customer_id AND rating BETWEEN 1 AND 5)
        AS products_reviewed,
    (SELECT count(DISTINCT product_id) FROM wishlists WHERE customer_id = figures.customer_id) AS products_wished
FROM figures
