WITH RECURSIVE climb(category_id, next_id, passed) AS (
    SELECT category_id, parent_id, [{id: category_id, name: name}] FROM categories
    UNION ALL
    SELECT climb.category_id, above.parent_id, list_prepend({id: above.category_id, name: above.name}, passed)
    FROM climb JOIN categories above ON above.category_id = next_id
    WHERE NOT list_contains([step.id FOR step IN passed], next_id)
), ended AS (
    SELECT category_id,
        array_to_string([step.name FOR step IN list_sort(passed)], ' → ') AS path,
        array_to_string([step.name FOR step IN passed], ' → ') AS path_by_depth
    FROM climb
    WHERE NOT EXISTS (FROM categories above WHERE above.category_id = next_id)
)
SELECT *
FROM (SELECT category_id FROM categories UNION SELECT category_id FROM products) LEFT JOIN ended USING (category_id)
