WITH wanted AS (
    SELECT request_id, requested_at, unnest(product_ids) AS product_id FROM order_requests
), windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, requested_at, 'UTC') - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM wanted
    WHERE product_id IS NOT NULL
)
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(DISTINCT request_id) DESC, product_id)::INT AS position,
    product_id, count(DISTINCT request_id) AS request_count
FROM windowed
GROUP BY window_start, product_id
QUALIFY position <= 10
