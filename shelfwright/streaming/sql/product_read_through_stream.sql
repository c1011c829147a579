-- Each product request, answered through a cache that its own misses fill.
WITH RECURSIVE requests AS (
    SELECT *, row_number() OVER (PARTITION BY sku, called_at ORDER BY call_id) AS place_in_tie
    FROM {{product_requests}}
), entries AS (
    SELECT sku, min(called_at) AS cached_at FROM requests GROUP BY sku
    UNION ALL
    SELECT sku, min(called_at)
    FROM entries
    JOIN requests USING (sku)
    WHERE called_at >= cached_at + INTERVAL 36 HOUR
    GROUP BY sku
)
SELECT call_id, r.sku,
    CASE
        WHEN p.sku IS NULL THEN 'missing'
        WHEN called_at = cached_at AND place_in_tie = 1 THEN 'database'
        ELSE 'cache'
    END AS source,
    name, price, cached_at + INTERVAL 36 HOUR AS expires_at
FROM requests r
LEFT JOIN {{product_view}} p ON p.sku = r.sku
LEFT JOIN entries e
    ON e.sku = p.sku AND called_at >= cached_at AND called_at < cached_at + INTERVAL 36 HOUR
