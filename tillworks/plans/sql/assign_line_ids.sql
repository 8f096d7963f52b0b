WITH lines AS (
    SELECT DISTINCT request_id, generate_subscripts(product_ids, 1)::INT AS line_no, unnest(product_ids) AS product_id
    FROM order_requests
)
SELECT *,
    (SELECT coalesce(max(item_id), 0) FROM order_items) + row_number() OVER (ORDER BY request_id, line_no) AS item_id
FROM lines
