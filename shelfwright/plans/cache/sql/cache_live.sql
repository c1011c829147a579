-- What the cache holds at the start of July 2024.
SELECT sku, name, price, description, upc, expires_at
FROM {{cache_writes}}
WHERE delivered_at <= TIMESTAMP '2024-07-01'
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY delivered_at DESC, message_id DESC) = 1
    AND expires_at > TIMESTAMP '2024-07-01'
