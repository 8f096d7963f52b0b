WITH RECURSIVE descent(category_id, names) AS (
    SELECT category_id, [name] FROM categories WHERE parent_id IS NULL
    UNION ALL
    SELECT child.category_id, list_append(names, child.name)
    FROM descent JOIN categories child ON child.parent_id = descent.category_id
)
SELECT categories.*, array_to_string(names, ' → ') AS full_path, len(names)::INT AS depth
FROM categories JOIN descent USING (category_id)
