WITH sound AS (
    SELECT DISTINCT review_id, first(review_id) OVER (
        PARTITION BY product_id, customer_id ORDER BY created_at >= '2025-07-01 00:00:00+00', review_id
    ) AS kept_review_id
    FROM reviews SEMI JOIN products USING (product_id) SEMI JOIN customers USING (customer_id)
    WHERE rating BETWEEN 1 AND 5
)
SELECT DISTINCT review_id,
    CASE WHEN kept_review_id IS NULL THEN 'rejected' WHEN kept_review_id = review_id THEN 'inserted' ELSE 'skipped' END
        AS outcome,
    kept_review_id
FROM reviews LEFT JOIN sound USING (review_id)
