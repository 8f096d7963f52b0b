-- The mean is rounded in whole cents, because DuckDB divides decimals as doubles.
WITH days AS (
    SELECT timezone('UTC', created_at)::DATE AS day, sum(total_amount) AS revenue, row_number() OVER (ORDER BY day) AS n
    FROM shop_orders
    WHERE status NOT IN ('cancelled', 'refunded')
    GROUP BY day
), spans AS (
    SELECT days.day, days.revenue, (sum(recent.revenue) * 100)::HUGEINT AS cents, count(*) AS length
    FROM days JOIN days recent ON recent.n BETWEEN days.n - 6 AND days.n
    GROUP BY ALL
)
SELECT day, revenue, (sign(cents) * ((2 * abs(cents) + length) // (2 * length)))::DECIMAL(35, 0) * 0.01 AS moving_avg_7d
FROM spans
