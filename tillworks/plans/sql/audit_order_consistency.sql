SELECT order_id, 'no_lines' AS finding FROM shop_orders ANTI JOIN order_items USING (order_id)
UNION ALL
SELECT order_id, 'before_registration' FROM shop_orders JOIN customers USING (customer_id)
WHERE created_at < registered_at
UNION ALL
SELECT order_id, 'foreign_address' FROM shop_orders JOIN addresses USING (address_id)
WHERE addresses.customer_id != shop_orders.customer_id
UNION ALL
SELECT order_id, 'promo_outside_dates' FROM shop_orders JOIN promo_codes USING (promo_id)
WHERE timezone('UTC', created_at)::DATE NOT BETWEEN valid_from AND valid_until
UNION ALL
SELECT order_id, 'shipped_too_early' FROM shop_orders WHERE shipped_at < created_at
UNION ALL
SELECT order_id, 'delivered_too_early' FROM shop_orders WHERE delivered_at < created_at OR delivered_at < shipped_at
