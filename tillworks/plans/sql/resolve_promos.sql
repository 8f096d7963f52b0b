SELECT DISTINCT request_id,
    CASE
        WHEN promo_code IS NULL THEN 'none'
        WHEN promo_id IS NULL THEN 'unknown'
        WHEN timezone('UTC', requested_at)::DATE < valid_from THEN 'not_started'
        WHEN timezone('UTC', requested_at)::DATE > valid_until THEN 'expired'
        WHEN times_used >= max_uses THEN 'used_up'
        ELSE 'valid'
    END AS promo_state,
    promo_id,
    CASE promo_state WHEN 'valid' THEN discount_pct WHEN 'none' THEN 0 END::DECIMAL(5, 2) AS discount_pct
FROM order_requests LEFT JOIN promo_codes ON code = promo_code
