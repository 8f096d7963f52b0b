WITH members AS (
    SELECT customer_id, date_trunc('month', timezone('UTC', registered_at))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS registered
    FROM customers
), cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, timezone('UTC', created_at)::DATE)::INT AS months_since,
        registered, sum(total_amount) AS revenue,
        sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cumulative_revenue
    FROM shop_orders JOIN members USING (customer_id)
    WHERE status NOT IN ('cancelled', 'refunded')
    GROUP BY cohort_month, months_since, registered
)
SELECT *,
    ((abs(cumulative_revenue * 200)::HUGEINT + registered) // (2 * registered))::DECIMAL(35, 0)
        * sign(cumulative_revenue) * 0.01 AS revenue_per_customer
FROM cells
