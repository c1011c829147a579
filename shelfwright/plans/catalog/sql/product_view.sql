-- One product per sku.
SELECT sku, entity_id, name, round(coalesce(price, 0), 2)::DECIMAL(20, 2) AS price,
    short_description AS description, upc
FROM {{product_flat_table}}
WHERE sku IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY entity_id) = 1
