-- The skus with at least one in 200 of their day's requests.
SELECT called_at::DATE AS call_date, sku, count(*) AS requests,
    (sum(count(*)) OVER (PARTITION BY call_date))::BIGINT AS day_requests
FROM {{product_requests}}
WHERE sku IS NOT NULL
GROUP BY call_date, sku
QUALIFY 200 * requests >= day_requests
