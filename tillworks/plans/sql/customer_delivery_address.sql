SELECT customer_id, address_id, city, postal_code,
    count(*) OVER owner AS address_count,
    count(*) FILTER (is_default) OVER owner AS default_count
FROM addresses SEMI JOIN customers USING (customer_id)
WINDOW owner AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (owner ORDER BY is_default DESC, address_id) = 1
