SELECT customer_id, product_id, min(coalesce(added_at, '2026-01-01 00:00:00+00')) AS added_at
FROM wishlists SEMI JOIN customers USING (customer_id) SEMI JOIN products USING (product_id)
GROUP BY ALL
