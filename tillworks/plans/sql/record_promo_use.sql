SELECT promo_id, code, count(order_id) AS new_uses, promo_codes.times_used + new_uses AS times_used,
    coalesce(promo_codes.times_used + new_uses > max_uses, false) AS over_limit
FROM promo_codes LEFT JOIN shop_orders USING (promo_id)
GROUP BY promo_id, code, promo_codes.times_used, max_uses
