WITH counted AS (
    SELECT DISTINCT ON (product_id, customer_id) *
    FROM reviews
    WHERE product_id IS NOT NULL AND customer_id IS NOT NULL AND rating BETWEEN 1 AND 5
    ORDER BY review_id
), judged AS (
    SELECT product_id, rating, EXISTS (
        FROM order_items line JOIN shop_orders header USING (order_id)
        WHERE line.product_id = counted.product_id AND header.customer_id = counted.customer_id
            AND header.created_at <= counted.created_at AND status NOT IN ('cancelled', 'refunded')
    ) AS verified
    FROM counted
)
SELECT product_id,
    count(*) FILTER (verified) AS verified_count,
    ((20 * sum(rating) FILTER (verified) + verified_count) // (2 * verified_count) * 0.1)::DECIMAL(2, 1)
        AS verified_rating,
    count(*) FILTER (NOT verified) AS other_count,
    ((20 * sum(rating) FILTER (NOT verified) + other_count) // (2 * other_count) * 0.1)::DECIMAL(2, 1) AS other_rating
FROM judged
GROUP BY product_id
