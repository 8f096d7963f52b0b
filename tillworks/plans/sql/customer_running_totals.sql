SELECT order_id, customer_id, concat(first_name, ' ', last_name) AS customer,
    row_number() OVER one_by_one AS order_num,
    total_amount,
    sum(total_amount) OVER by_instant AS running_total,
    (total_amount - lag(total_amount) OVER one_by_one)::DECIMAL(13, 2) AS diff_vs_prev
FROM shop_orders JOIN customers USING (customer_id)
WHERE status NOT IN ('cancelled', 'refunded')
WINDOW
    one_by_one AS (PARTITION BY customer_id ORDER BY created_at, order_id),
    by_instant AS (PARTITION BY customer_id ORDER BY created_at RANGE UNBOUNDED PRECEDING)
