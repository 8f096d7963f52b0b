WITH tracked AS (
    SELECT total_amount, (created_at AT TIME ZONE 'UTC')::DATE AS created, (shipped_at AT TIME ZONE 'UTC')::DATE AS shipped,
        (delivered_at AT TIME ZONE 'UTC')::DATE AS delivered
    FROM shop_orders
    WHERE status IN ('new', 'confirmed', 'processing') OR status = 'shipped' AND shipped_at IS NOT NULL
        OR status = 'delivered' AND shipped_at IS NOT NULL AND delivered_at IS NOT NULL
), days AS (
    SELECT unnest(generate_series(min(created), max(created), INTERVAL 1 DAY))::DATE AS day FROM tracked
), states AS (
    SELECT day, created, total_amount, created IS NOT NULL AND (shipped <= day) IS NOT TRUE AS waiting, shipped <= day AS moving
    FROM days LEFT JOIN tracked ON created <= day AND coalesce(delivered, 'infinity'::DATE) > day
)
SELECT day, count(*) FILTER (waiting) AS waiting_orders, coalesce(sum(total_amount) FILTER (waiting), 0) AS waiting_amount,
    (day - min(created) FILTER (waiting))::INT AS oldest_waiting_days, count(*) FILTER (moving) AS in_transit_orders
FROM states GROUP BY day
