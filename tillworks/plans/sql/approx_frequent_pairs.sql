WITH held AS (
    SELECT DISTINCT order_id, product_id FROM order_items
)
SELECT low.product_id AS product_a_id, high.product_id AS product_b_id, count(*) AS together
FROM held low JOIN held high USING (order_id)
WHERE low.product_id < high.product_id
GROUP BY product_a_id, product_b_id
QUALIFY 20000 * together > sum(together) OVER ()
