-- Each unbroken run of equal content among a sku's messages.
WITH changes AS (
    FROM (SELECT *, struct_pack(name, price, description, upc) AS content FROM {{cache_writes}})
    WINDOW in_order AS (PARTITION BY sku ORDER BY enqueued_at, message_id, delivered_at)
    QUALIFY content IS DISTINCT FROM lag(content) OVER in_order
)
SELECT sku, (row_number() OVER in_order)::INT AS version, name, price, description, upc,
    enqueued_at AS valid_from, lead(enqueued_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY sku ORDER BY enqueued_at, message_id, delivered_at)
