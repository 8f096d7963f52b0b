WITH RECURSIVE held AS (
    SELECT DISTINCT order_id, product_id FROM order_items
), found(order_id, ids) AS (
    SELECT order_id, [product_id] FROM held
    UNION ALL
    SELECT order_id, list_append(ids, product_id)
    FROM found JOIN held USING (order_id)
    WHERE len(ids) < 4 AND product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= 5
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS together
FROM found
WHERE len(ids) > 1
GROUP BY ids
