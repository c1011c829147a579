-- Per attribute, its filled, misplaced, orphaned and repeated values.
WITH judged AS (
    SELECT attribute_id, attribute_code, entity_type_code, v.entity_id, store_id,
        e.entity_id IS NOT NULL AS is_product,
        list_filter([
            CASE WHEN value_varchar IS NOT NULL THEN 'varchar' END,
            CASE WHEN value_text IS NOT NULL THEN 'text' END,
            CASE WHEN value_decimal IS NOT NULL THEN 'decimal' END,
            CASE WHEN value_int IS NOT NULL THEN 'int' END
        ], lambda kind: kind IS NOT NULL) AS kinds,
        list_contains(kinds, backend_type) AS filled,
        count(*) OVER (PARTITION BY attribute_id, v.entity_id, store_id) AS slot_rows
    FROM catalog_product_value v
    FULL JOIN eav_attribute USING (attribute_id)
    LEFT JOIN catalog_product_entity e ON e.entity_id = v.entity_id
    WHERE entity_type_code = 'catalog_product' OR v.entity_id IS NOT NULL
)
SELECT attribute_id, attribute_code, entity_type_code,
    count(entity_id) AS value_rows,
    count(DISTINCT entity_id) FILTER (filled AND is_product AND store_id = 0) AS products_filled,
    (SELECT count(*) FROM catalog_product_entity) - products_filled AS products_missing,
    count(*) FILTER (len(kinds) > filled::INT) AS misplaced_rows,
    count(entity_id) FILTER (NOT is_product) AS orphan_rows,
    count(DISTINCT (entity_id, store_id)) FILTER (slot_rows > 1) AS repeated_slots
FROM judged
GROUP BY attribute_id, attribute_code, entity_type_code
