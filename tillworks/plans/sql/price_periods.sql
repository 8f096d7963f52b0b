WITH settings AS (
    SELECT product_id, price, NULL::TIMESTAMPTZ AS valid_from FROM products
    UNION ALL
    SELECT product_id, arg_max(new_price, update_id), changed_at
    FROM product_updates SEMI JOIN products USING (product_id)
    WHERE new_price > 0 AND coalesce(new_stock, 0) >= 0
    GROUP BY product_id, changed_at
), starts AS (
    FROM settings
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
)
SELECT product_id, row_number() OVER history::INT AS period_no, price, valid_from,
    lead(valid_from) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
