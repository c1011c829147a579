-- Each distinct delivery with its product, and the reason if its body is invalid.
WITH unpacked AS (
    SELECT DISTINCT *,
        regexp_full_match(body, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
            AS is_base64,
        try(decode(from_base64(body))) AS payload
    FROM cache_queue_message
), parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload ELSE 'null' END AS product FROM unpacked
)
SELECT message_id, enqueued_at, delivered_at, payload,
    json_extract_string(product, '$.Sku') AS sku,
    json_extract_string(product, '$.Name') AS name,
    TRY_CAST(coalesce(json_extract_string(product, '$.Price'), '0') AS DECIMAL(20, 2)) AS price,
    json_extract_string(product, '$.Description') AS description,
    json_extract_string(product, '$.Upc') AS upc,
    CASE
        WHEN coalesce(body, '') = '' THEN 'EMPTY_BODY'
        WHEN NOT is_base64 THEN 'BAD_BASE64'
        WHEN json_type(product) <> 'OBJECT' THEN 'BAD_JSON'
        WHEN json_type(product, '$.Sku') IS DISTINCT FROM 'VARCHAR' THEN 'MISSING_SKU'
        WHEN price IS NULL
            OR json_type(product, '$.Price') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR json_type(product, '$.Name') NOT IN ('VARCHAR', 'NULL')
            OR json_type(product, '$.Description') NOT IN ('VARCHAR', 'NULL')
            OR json_type(product, '$.Upc') NOT IN ('VARCHAR', 'NULL')
            THEN 'BAD_FIELD'
    END AS reason
FROM parsed
