-- Where an order's current tickets and its lines differ in units.
WITH tickets AS (
    FROM {{pick_ticket_register_upsert}} WHERE order_number IS NOT NULL
), ticketed AS (
    SELECT order_number, sku, sum(units) AS units
    FROM (SELECT order_number, unnest(line_items, recursive := true) FROM tickets)
    GROUP BY order_number, sku
), ordered AS (
    SELECT order_number, sku, sum(round(qty_ordered)) AS units
    FROM sales_order_item
    JOIN {{numbered_orders}} USING (order_id)
    WHERE product_type = 'simple' AND sku IS NOT NULL
        AND order_number IN (SELECT order_number FROM tickets)
    GROUP BY order_number, sku
)
SELECT order_number, sku,
    coalesce(ordered.units, 0)::BIGINT AS ordered_units,
    coalesce(ticketed.units, 0)::BIGINT AS ticket_units,
    CASE
        WHEN order_id IS NULL THEN 'UNKNOWN_ORDER'
        WHEN ticket_units < ordered_units THEN 'SHORT'
        ELSE 'EXCESS'
    END AS finding
FROM ticketed
FULL JOIN ordered USING (order_number, sku)
LEFT JOIN {{numbered_orders}} USING (order_number)
WHERE ticket_units <> ordered_units
