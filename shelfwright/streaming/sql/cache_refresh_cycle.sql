-- The live cache after a refresh at the start of July 2024.
SELECT *, false AS refreshed FROM {{cache_live}}
UNION ALL
SELECT sku, name, price, description, upc, TIMESTAMP '2024-07-01' + INTERVAL 36 HOUR, true
FROM {{recent_products_to_cache}}
WHERE found
