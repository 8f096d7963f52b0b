WITH months AS (
    SELECT date_trunc('month', timezone('UTC', created_at))::DATE AS month,
        sum(total_amount) AS revenue, count(*) AS orders_count
    FROM shop_orders
    WHERE status NOT IN ('cancelled', 'refunded')
    GROUP BY ALL
), steps AS (
    SELECT months.*, earlier.revenue AS prev_revenue,
        ((months.revenue - earlier.revenue) * 100)::HUGEINT AS gain,
        if(earlier.revenue > 0, earlier.revenue * 100, NULL)::HUGEINT AS base
    FROM months ASOF LEFT JOIN months earlier ON months.month > earlier.month
)
SELECT * EXCLUDE (gain, base),
    ((sign(gain) * ((2000 * abs(gain) + base) // (2 * base)))::DECIMAL(35, 0) * 0.1)::DECIMAL(38, 1) AS growth_pct
FROM steps
