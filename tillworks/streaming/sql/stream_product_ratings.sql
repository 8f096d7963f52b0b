WITH counted AS (
    SELECT product_id, arg_min(rating, review_id) AS rating
    FROM reviews
    WHERE product_id IS NOT NULL AND customer_id IS NOT NULL AND rating BETWEEN 1 AND 5
    GROUP BY product_id, customer_id
)
SELECT product_id, count(*) AS review_count,
    ((20 * sum(rating) + review_count) // (2 * review_count) * 0.1)::DECIMAL(2, 1) AS avg_rating
FROM counted
GROUP BY product_id
