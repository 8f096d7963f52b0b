WITH held AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM order_items
    GROUP BY order_id, product_id
)
SELECT own.product_id,
    row_number() OVER (PARTITION BY own.product_id ORDER BY count(*) DESC, other.product_id)::INT AS position,
    other.product_id AS companion_id,
    count(*) AS together,
    together / own.baskets AS confidence,
    confidence / (other.baskets / (SELECT count(DISTINCT order_id) FROM order_items)) AS lift
FROM held own JOIN held other USING (order_id)
WHERE own.product_id != other.product_id
GROUP BY own.product_id, own.baskets, other.product_id, other.baskets
HAVING together > 1
QUALIFY position <= 5
