WITH counted AS (
    SELECT product_id, arg_min(rating, review_id) AS rating
    FROM reviews
    WHERE customer_id IS NOT NULL AND rating BETWEEN 1 AND 5
    GROUP BY product_id, customer_id
)
SELECT product_id, products.name AS product_name, sku, price, stock_qty, categories.name AS category,
    brands.name AS brand,
    coalesce((20 * sum(rating) + count(rating)) // (2 * count(rating)) * 0.1, 0)::DECIMAL(2, 1) AS avg_rating,
    count(rating) AS review_count
FROM products
    JOIN categories USING (category_id)
    LEFT JOIN brands USING (brand_id)
    LEFT JOIN counted USING (product_id)
WHERE is_active
GROUP BY ALL
