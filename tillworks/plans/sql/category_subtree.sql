-- Not stepping back onto the start ends the walk if the start lies on a loop.
WITH RECURSIVE branch(category_id, indent) AS (
    SELECT category_id, '' FROM categories WHERE slug = 'electronics'
    UNION ALL
    SELECT child.category_id, indent || '    '
    FROM branch JOIN categories child ON child.parent_id = branch.category_id AND child.slug != 'electronics'
)
SELECT category_id, indent || categories.name AS tree, count(product_id) AS products_count
FROM branch JOIN categories USING (category_id) LEFT JOIN products USING (category_id)
GROUP BY ALL
