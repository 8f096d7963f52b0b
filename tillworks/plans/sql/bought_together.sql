WITH held AS (
    SELECT DISTINCT order_id, product_id, name FROM order_items JOIN products USING (product_id)
)
SELECT low.product_id AS product_a_id, high.product_id AS product_b_id,
    low.name AS product_a, high.name AS product_b, count(*) AS together
FROM held low JOIN held high USING (order_id)
WHERE low.product_id < high.product_id
GROUP BY ALL
HAVING together > 1
ORDER BY together DESC, product_a_id, product_b_id
LIMIT 15
