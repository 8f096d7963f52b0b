WITH requests AS (
    SELECT DISTINCT request_id, product_ids, quantities, coalesce(discount_pct, 0) AS pct
    FROM order_requests LEFT JOIN promo_codes ON code = promo_code
    WHERE len(product_ids) = len(quantities) AND (
        promo_code IS NULL
        OR timezone('UTC', requested_at)::DATE BETWEEN valid_from AND valid_until
            AND (times_used >= max_uses) IS NOT TRUE
    )
), lines AS (
    SELECT request_id, pct, generate_subscripts(product_ids, 1)::INT AS line_no,
        unnest(product_ids) AS product_id, unnest(quantities) AS quantity
    FROM requests
)
SELECT request_id, line_no, product_id, quantity, price AS unit_price,
    (quantity::DECIMAL(20, 0) * price)::DECIMAL(38, 2) AS line_amount,
    round(sum(line_amount) OVER request * (100 - pct) * 0.01, 2) AS request_total
FROM lines LEFT JOIN products USING (product_id)
WINDOW request AS (PARTITION BY request_id)
QUALIFY bool_and(coalesce(is_active AND quantity > 0, false)) OVER request
