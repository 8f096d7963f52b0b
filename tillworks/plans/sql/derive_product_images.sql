SELECT product_id, sort_order, row_number() OVER (ORDER BY product_id, sort_order) AS image_id,
    format('https://cdn.shop.example/img/{}_{}.webp', sku, sort_order) AS url
FROM (SELECT product_id, sku, unnest([1, 2])::SMALLINT AS sort_order FROM products)
