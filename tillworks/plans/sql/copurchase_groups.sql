WITH RECURSIVE held AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM order_items
    GROUP BY order_id, product_id
), strong AS (
    SELECT own.product_id, other.product_id AS neighbour
    FROM held own JOIN held other USING (order_id)
    WHERE own.product_id != other.product_id
    GROUP BY own.product_id, own.baskets, other.product_id, other.baskets
    HAVING count(*) > 1 AND 10 * count(*) >= greatest(own.baskets, other.baskets)
), lowest(product_id, group_id) USING KEY (product_id) AS (
    SELECT DISTINCT product_id, product_id FROM strong
    UNION ALL
    SELECT neighbour, min(lowest.group_id)
    FROM lowest JOIN strong USING (product_id) JOIN recurring.lowest known ON known.product_id = neighbour
    WHERE lowest.group_id < known.group_id
    GROUP BY neighbour
)
SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, count(*) AS links
FROM lowest JOIN strong USING (product_id)
GROUP BY product_id, group_id
