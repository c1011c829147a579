-- Each sku's stock, net of its reservations.
WITH totals AS (
    SELECT sku, entity_id,
        coalesce(
            (SELECT sum(qty) FROM cataloginventory_stock_status WHERE product_id = entity_id), 0
        ) AS on_hand,
        coalesce((SELECT sum(quantity) FROM inventory_reservation r WHERE r.sku = p.sku), 0)
            AS reserved
    FROM {{product_view}} p
)
SELECT t.sku, on_hand, reserved, on_hand + reserved AS salable,
    coalesce(status = 1, false) AS enabled
FROM totals t
JOIN {{product_flat_table}} USING (entity_id)
