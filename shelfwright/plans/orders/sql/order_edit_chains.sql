-- Each edited order with the original that it descends from.
WITH RECURSIVE walk AS (
    SELECT entity_id AS order_id, entity_id, increment_id, relation_parent_id, [entity_id] AS path
    FROM sales_order
    WHERE relation_parent_id IS NOT NULL
    UNION ALL
    SELECT w.order_id, p.entity_id, p.increment_id, p.relation_parent_id, w.path || [p.entity_id]
    FROM walk w
    JOIN sales_order p ON p.entity_id = w.relation_parent_id
    WHERE NOT list_contains(w.path, p.entity_id)
), ends AS (
    FROM walk w ANTI JOIN sales_order p ON p.entity_id = w.relation_parent_id
)
SELECT o.entity_id AS order_id, e.entity_id AS original_order_id,
    e.increment_id AS original_order_number, (len(e.path) - 1)::INT AS edits,
    CASE
        WHEN e.entity_id IS NULL THEN 'cycle'
        WHEN e.relation_parent_id IS NULL THEN 'complete'
        ELSE 'broken'
    END AS chain_state
FROM sales_order o
LEFT JOIN ends e ON e.order_id = o.entity_id
WHERE o.relation_parent_id IS NOT NULL
