-- The recently sold skus that aren't cached.
SELECT sku, entity_id IS NOT NULL AS found, name, price, description, upc
FROM {{recent_products}}
LEFT JOIN {{product_view}} USING (sku)
WHERE sku NOT IN (SELECT sku FROM {{cache_live}})
