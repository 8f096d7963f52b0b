SELECT product_id, name, sku, price, stock_qty
FROM products ANTI JOIN order_items USING (product_id)
WHERE is_active
