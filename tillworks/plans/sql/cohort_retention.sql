WITH visits AS (
    SELECT DISTINCT
        customer_id,
        date_trunc('month', timezone('UTC', registered_at))::DATE AS cohort_month,
        date_diff('month', cohort_month, timezone('UTC', created_at)::DATE)::INT AS months_since
    FROM shop_orders JOIN customers USING (customer_id)
), sized AS (
    SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY cohort_month) AS cohort_size FROM visits
)
SELECT cohort_month, cohort_size, months_since, count(*) AS active,
    ((2000 * count(*) + cohort_size) // (2 * cohort_size) * 0.1)::DECIMAL(4, 1) AS retention_pct
FROM sized
GROUP BY cohort_month, cohort_size, months_since
