WITH totals AS (
    SELECT order_id, total_amount AS stored_total, sum(quantity::DECIMAL(20, 0) * unit_price) AS gross,
        round(gross * (100 - coalesce(discount_pct, 0)) * 0.01, 2) AS expected_total
    FROM shop_orders JOIN order_items USING (order_id) LEFT JOIN promo_codes USING (promo_id)
    GROUP BY order_id, total_amount, discount_pct
)
SELECT order_id, stored_total, expected_total, stored_total - expected_total AS difference,
    CASE
        WHEN stored_total = 0 THEN 'never_totalled'
        WHEN stored_total = gross THEN 'discount_missed'
        ELSE if(difference > 0, 'above', 'below')
    END AS kind
FROM totals
WHERE difference != 0
