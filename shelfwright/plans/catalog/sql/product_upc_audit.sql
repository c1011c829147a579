-- The skus whose barcode is at fault.
WITH codes AS (
    SELECT sku, trim(upc, ' ') AS upc, count(*) OVER (PARTITION BY trim(upc, ' ')) AS uses
    FROM {{product_view}}
)
SELECT sku, upc,
    CASE
        WHEN coalesce(upc, '') = '' THEN 'MISSING'
        WHEN NOT regexp_full_match(upc, '[0-9]{12}') THEN 'BAD_FORMAT'
        WHEN list_sum([upc[n]::INT * (1 + n % 2 * 2) FOR n IN range(1, 13)]) % 10 > 0
            THEN 'BAD_CHECK_DIGIT'
        WHEN uses > 1 THEN 'SHARED'
    END AS fault,
    CASE WHEN fault = 'MISSING' THEN 0 ELSE uses END AS skus_with_upc
FROM codes
WHERE fault IS NOT NULL
