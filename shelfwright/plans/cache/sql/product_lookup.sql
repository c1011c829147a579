-- Each product request answered from the cache, else from the catalog.
SELECT r.call_id, r.sku,
    CASE
        WHEN w.sku IS NOT NULL THEN 'cache' WHEN p.sku IS NOT NULL THEN 'database' ELSE 'missing'
    END AS source,
    if(w.sku IS NULL, p.name, w.name) AS name,
    if(w.sku IS NULL, p.price, w.price) AS price,
    if(w.sku IS NULL, p.description, w.description) AS description,
    if(w.sku IS NULL, p.upc, w.upc) AS upc
FROM {{product_requests}} r
LEFT JOIN {{cache_writes}} w
    ON w.sku = r.sku AND w.delivered_at <= r.called_at AND r.called_at < w.expires_at
LEFT JOIN {{product_view}} p ON p.sku = r.sku
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY delivered_at DESC, message_id DESC) = 1
