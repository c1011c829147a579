-- Every catalog entity with its default value of each standard attribute.
SELECT e.entity_id, e.sku,
    max(value_varchar) FILTER (code = 'name') AS name,
    max(value_varchar) FILTER (code = 'brand') AS brand,
    max(value_varchar) FILTER (code = 'color') AS color,
    max(value_varchar) FILTER (code = 'upc') AS upc,
    max(value_varchar) FILTER (code = 'category') AS category,
    max(value_text) FILTER (code = 'description') AS description,
    max(value_text) FILTER (code = 'short_description') AS short_description,
    max(value_decimal) FILTER (code = 'price') AS price,
    max(value_decimal) FILTER (code = 'special_price') AS special_price,
    max(value_decimal) FILTER (code = 'cost') AS cost,
    max(value_decimal) FILTER (code = 'weight') AS weight,
    max(value_int) FILTER (code = 'status') AS status,
    max(value_int) FILTER (code = 'visibility') AS visibility,
    max(value_int) FILTER (code = 'warranty_months') AS warranty_months
FROM catalog_product_entity e
LEFT JOIN {{product_values}} v ON v.entity_id = e.entity_id AND v.store_id = 0
GROUP BY e.entity_id, e.sku
