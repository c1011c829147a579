-- The hits, and the outdated ones among them, that the recorded writes give under other lifetimes.
WITH answered AS (
    SELECT epoch_us(called_at) - epoch_us(delivered_at) AS age,
        p.sku IS NULL OR (w.name, w.price, w.description, w.upc)
            IS DISTINCT FROM (p.name, p.price, p.description, p.upc) AS outdated
    FROM {{product_requests}} r
    LEFT JOIN {{cache_writes}} w ON w.sku = r.sku AND w.delivered_at <= r.called_at
    LEFT JOIN {{product_view}} p ON p.sku = r.sku
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY delivered_at DESC, message_id DESC) = 1
)
SELECT lifetime_hours, count(*) AS requests,
    count(*) FILTER (age < lifetime_hours * 3600000000) AS hits,
    count(*) FILTER (age < lifetime_hours * 3600000000 AND outdated) AS outdated_hits,
    hits / requests AS hit_rate
FROM (SELECT *, unnest([1, 3, 6, 12, 24, 36, 48, 72, 168]) AS lifetime_hours FROM answered)
GROUP BY lifetime_hours
