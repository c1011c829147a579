-- Each sku's cache entry after all deliveries.
SELECT sku, message_id, payload, delivered_at AS cached_at, expires_at
FROM {{cache_writes}}
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY delivered_at DESC, message_id DESC) = 1
