-- Requested skus that the catalog lacks, with the catalog skus one edit away.
WITH skus AS (
    SELECT DISTINCT sku FROM catalog_product_entity WHERE sku IS NOT NULL
), unknown AS (
    SELECT sku AS asked, count(*) AS requests
    FROM {{product_requests}}
    WHERE sku IS NOT NULL AND sku NOT IN (FROM skus)
    GROUP BY sku
)
SELECT asked AS requested_sku, requests, count(sku) AS candidates, min(sku) AS suggested_sku
FROM unknown
LEFT JOIN skus ON list_bool_or(list_transform(
    range(greatest(length(asked), length(sku))),
    lambda n: left(asked, n) = left(sku, n) AND (
        substr(asked, n + 2) = substr(sku, n + 2)
        OR substr(asked, n + 1) = substr(sku, n + 2)
        OR substr(asked, n + 2) = substr(sku, n + 1)
    )
))
GROUP BY asked, requests
