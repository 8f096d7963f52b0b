WITH quintiles AS (
    SELECT customer_id,
        ntile(5) OVER (ORDER BY timezone('UTC', max(created_at))::DATE, customer_id)::INT AS r,
        ntile(5) OVER (ORDER BY count(*), customer_id)::INT AS f,
        ntile(5) OVER (ORDER BY sum(total_amount), customer_id)::INT AS m
    FROM shop_orders
    WHERE status NOT IN ('cancelled', 'refunded')
    GROUP BY customer_id
)
SELECT customer_id, concat(first_name, ' ', last_name) AS customer, r, f, m, r + f + m AS total,
    CASE
        WHEN 3 IN (r, f) THEN 'Average'
        WHEN r > 3 THEN if(f > 3, 'VIP', 'Promising newcomer')
        ELSE if(f > 3, 'Lapsing loyal', 'Lost')
    END AS segment
FROM quintiles JOIN customers USING (customer_id)
