-- The paid orders that can't become a document.
WITH lines AS (
    SELECT order_id AS id,
        bool_or(sku IS NULL OR qty_ordered IS NULL) AS has_null,
        count(sku) > count(DISTINCT sku) AS has_repeat,
        bool_or(NOT EXISTS (FROM catalog_product_entity e WHERE e.sku = i.sku)) AS has_unknown
    FROM sales_order_item i
    WHERE product_type = 'simple'
    GROUP BY order_id
)
SELECT id AS order_id, order_number,
    CASE
        WHEN order_number IS NULL OR state IS NULL OR status IS NULL OR shipping IS NULL
            OR order_total IS NULL OR shipping_total IS NULL OR payment_method IS NULL OR has_null
            THEN 'NULL_REQUIRED_FIELD'
        WHEN has_repeat THEN 'DUPLICATE_SKU'
        WHEN has_unknown THEN 'MISSING_PRODUCT'
    END AS reason
FROM {{order_headers}}
LEFT JOIN lines USING (id)
WHERE reason IS NOT NULL
