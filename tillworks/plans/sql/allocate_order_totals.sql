WITH lines AS (
    SELECT item_id, order_id, product_id, quantity * unit_price::DECIMAL(28, 2) AS gross_amount,
        greatest(gross_amount * 100, 0)::HUGEINT AS own, (total_amount * 100)::HUGEINT AS cents
    FROM order_items JOIN shop_orders USING (order_id) WHERE status NOT IN ('cancelled', 'refunded')
), weighed AS (
    SELECT *, if(max(own) OVER (PARTITION BY order_id) = 0, 1, own) AS weight FROM lines
), shares AS (
    SELECT *, abs(cents) * weight // sum(weight) OVER own_order AS share, abs(cents) * weight % sum(weight) OVER own_order AS rest
    FROM weighed WINDOW own_order AS (PARTITION BY order_id)
), topped_up AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY rest DESC, item_id)
        <= abs(cents) - sum(share) OVER (PARTITION BY order_id) AS gets_a_cent
    FROM shares
)
SELECT item_id, order_id, product_id, gross_amount::DECIMAL(38, 2) AS gross_amount,
    (((share + gets_a_cent::INT) * sign(cents))::DECIMAL(16) * 0.01)::DECIMAL(12, 2) AS net_amount
FROM topped_up
