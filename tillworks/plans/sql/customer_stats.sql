SELECT customer_id, concat(first_name, ' ', last_name) AS full_name, email, own.*
FROM customers, LATERAL (
    SELECT count(*) AS orders_count, coalesce(sum(total_amount), 0) AS total_spent, max(created_at) AS last_order_at
    FROM shop_orders
    WHERE shop_orders.customer_id = customers.customer_id
) own
WHERE NOT is_deleted
