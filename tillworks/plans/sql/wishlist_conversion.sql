WITH saved AS (
    SELECT customer_id, product_id, min(added_at) AS saved_at FROM wishlists WHERE added_at IS NOT NULL GROUP BY ALL
), judged AS (
    SELECT product_id, EXISTS (
        FROM order_items line JOIN shop_orders header USING (order_id)
        WHERE line.product_id = saved.product_id AND header.customer_id = saved.customer_id
            AND created_at >= saved_at AND created_at < saved_at + INTERVAL 720 HOUR
            AND status NOT IN ('cancelled', 'refunded')
    ) AS bought
    FROM saved
)
SELECT product_id, count(*) AS wishes, count(*) FILTER (bought) AS converted,
    ((2000 * converted + wishes) // (2 * wishes) * 0.1)::DECIMAL(4, 1) AS conversion_pct
FROM judged
GROUP BY product_id
