-- Each product request, answered by a cache that deliveries, refreshes and requests all write to.
WITH RECURSIVE listed AS MATERIALIZED (
    SELECT * FROM {{product_view}}
), probes AS (
    SELECT sku, run_at AS moment, 2 AS turn, 0::BIGINT AS id FROM {{recent_products_backfill}}
    UNION ALL
    SELECT sku, called_at, 3, call_id FROM {{product_requests}}
), events AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY moment, turn, id) AS place
    FROM (
        SELECT sku, delivered_at AS moment, 1 AS turn, message_id AS id,
            name, price, description, upc, true AS can_write
        FROM {{cache_writes}}
        UNION ALL
        SELECT sku, moment, turn, id, name, price, description, upc, entity_id IS NOT NULL
        FROM probes LEFT JOIN listed USING (sku)
    )
), writes AS (
    SELECT sku, min(place) AS place, min(moment) AS moment FROM events WHERE can_write GROUP BY sku
    UNION ALL
    SELECT sku, min(e.place), min(e.moment)
    FROM writes w JOIN events e USING (sku)
    WHERE can_write AND e.place > w.place AND (turn = 1 OR e.moment >= w.moment + INTERVAL 36 HOUR)
    GROUP BY sku
), answers AS (
    SELECT r.id AS call_id, if(r.place = e.place, 'database', 'cache') AS origin,
        e.name, e.price, e.description, e.upc, e.moment + INTERVAL 36 HOUR AS expires_at,
        ['delivery', 'refresh', 'request'][e.turn] AS written_by
    FROM events r
    ASOF JOIN writes w ON w.sku = r.sku AND r.place >= w.place
    JOIN events e ON e.place = w.place
    WHERE r.turn = 3 AND r.moment < e.moment + INTERVAL 36 HOUR
)
SELECT call_id, sku, coalesce(origin, 'missing') AS source,
    name, price, description, upc, expires_at, written_by
FROM {{product_requests}} LEFT JOIN answers USING (call_id)
