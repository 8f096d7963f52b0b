WITH durations AS (
    SELECT lower(trim(city, ' ')) AS city, date_trunc('month', timezone('UTC', created_at))::DATE AS month,
        count(*) AS orders_count,
        list_sort(list((epoch_us(delivered_at) - epoch_us(created_at)) // 1000000)) AS seconds
    FROM shop_orders JOIN addresses USING (address_id)
    WHERE status = 'delivered' AND delivered_at >= created_at
    GROUP BY 1, 2
)
SELECT city, month, orders_count,
    seconds[(orders_count + 1) // 2] AS median_seconds, seconds[(9 * orders_count + 9) // 10] AS p90_seconds
FROM durations
