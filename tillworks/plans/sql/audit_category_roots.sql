WITH RECURSIVE climb(category_id, next_id, passed) AS (
    SELECT category_id, parent_id, [category_id] FROM categories
    UNION ALL
    SELECT climb.category_id, above.parent_id, list_append(passed, next_id)
    FROM climb JOIN categories above ON above.category_id = next_id
    WHERE NOT list_contains(passed, next_id)
), longest AS (
    SELECT *, if(next_id IS NULL, NULL, list_position(passed, next_id)) AS loop_at
    FROM climb
    QUALIFY len(passed) = max(len(passed)) OVER (PARTITION BY category_id)
)
SELECT category_id,
    CASE
        WHEN next_id IS NULL THEN 'rooted'
        WHEN loop_at IS NULL THEN 'lost_parent'
        WHEN loop_at = 1 THEN 'on_loop'
        ELSE 'below_loop'
    END AS state,
    if(loop_at IS NULL, passed[-1], list_min(passed[loop_at:])) AS anchor_id,
    (coalesce(loop_at, len(passed)) - 1)::INT AS hops
FROM longest
