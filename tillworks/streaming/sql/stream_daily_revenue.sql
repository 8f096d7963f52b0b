-- The mean is rounded in whole cents, because DuckDB divides decimals as doubles.
WITH days AS (
    SELECT timezone('UTC', created_at)::DATE AS day, count(*) AS orders_count, sum(total_amount) AS revenue,
        (sum(revenue) OVER recent * 100)::HUGEINT AS cents, count(*) OVER recent AS length
    FROM shop_orders
    WHERE status NOT IN ('cancelled', 'refunded')
    GROUP BY day
    WINDOW recent AS (ORDER BY day ROWS 6 PRECEDING)
)
SELECT day, orders_count, revenue,
    (sign(cents) * ((2 * abs(cents) + length) // (2 * length)))::DECIMAL(35, 0) * 0.01 AS moving_avg_7d
FROM days
