-- Each product as each store shows it.
WITH scoped AS (
    SELECT entity_id, store_id,
        max(value_varchar) FILTER (code = 'name') AS name,
        max(value_decimal) FILTER (code = 'price') AS price,
        max(value_int) FILTER (code = 'status') AS status
    FROM {{product_values}}
    GROUP BY entity_id, store_id
), shown AS (
    SELECT entity_id, sku,
        unnest((SELECT list(DISTINCT store_id) FROM catalog_product_value WHERE store_id <> 0))
            AS store_id
    FROM catalog_product_entity
)
SELECT p.entity_id, p.store_id, p.sku,
    coalesce(own.name, base.name) AS name,
    round(coalesce(own.price, base.price, 0), 2)::DECIMAL(20, 2) AS price,
    coalesce(own.status, base.status) AS status,
    own.name IS NOT NULL OR own.price IS NOT NULL OR own.status IS NOT NULL AS overridden
FROM shown p
LEFT JOIN scoped own ON own.entity_id = p.entity_id AND own.store_id = p.store_id
LEFT JOIN scoped base ON base.entity_id = p.entity_id AND base.store_id = 0
