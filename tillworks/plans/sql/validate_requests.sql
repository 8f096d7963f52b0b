WITH requests AS (
    SELECT DISTINCT * FROM order_requests
), positions AS (
    SELECT request_id, product_ids, quantities, unnest(range(1, len(product_ids) + 1)) AS line_no FROM requests
), lines AS (
    SELECT request_id, line_no,
        CASE
            WHEN price IS NULL THEN 'unknown_product'
            WHEN coalesce(quantities[line_no], 0) < 1 THEN 'invalid_quantity'
            WHEN abs(sum(quantities[line_no]::DECIMAL(20, 0) * price) OVER (PARTITION BY request_id ORDER BY line_no))
                >= 10000000000 THEN 'total_overflow'
        END AS fault
    FROM positions LEFT JOIN (FROM products WHERE is_active) ON product_id = product_ids[line_no]
), first_bad_line AS (
    SELECT request_id, min(line_no) AS line_no, arg_min(fault, line_no) AS fault
    FROM lines WHERE fault IS NOT NULL GROUP BY ALL
), headers AS (
    SELECT request_id,
        CASE
            WHEN len(product_ids) > 0 AND len(quantities) > 0 AND len(product_ids) != len(quantities)
                THEN 'length_mismatch'
            WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown_customer'
            WHEN address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM addresses) THEN 'unknown_address'
            WHEN coalesce(len(product_ids), 0) = 0 THEN 'empty_order'
        END AS header_fault
    FROM requests
)
SELECT request_id, coalesce(header_fault, fault) AS reason, if(header_fault IS NULL, line_no, NULL)::INT AS line_no
FROM headers LEFT JOIN first_bad_line USING (request_id)
