-- The live cache entries that the catalog has changed or dropped.
SELECT c.sku,
    if(p.sku IS NULL, 'evict', 'replace') AS action,
    list_filter([
        CASE WHEN c.name IS DISTINCT FROM p.name THEN 'name' END,
        CASE WHEN c.price IS DISTINCT FROM p.price THEN 'price' END,
        CASE WHEN c.description IS DISTINCT FROM p.description THEN 'description' END,
        CASE WHEN c.upc IS DISTINCT FROM p.upc THEN 'upc' END
    ], lambda field: field IS NOT NULL AND p.sku IS NOT NULL) AS changed_fields,
    c.price AS cached_price,
    p.price AS catalog_price
FROM {{cache_live}} c
LEFT JOIN {{product_view}} p ON p.sku = c.sku
WHERE p.sku IS NULL OR len(changed_fields) > 0
