-- The stock shared out among open order lines, oldest first.
WITH queue AS (
    SELECT item_id, order_id, sku, qty_ordered,
        sum(qty_ordered) OVER (PARTITION BY sku ORDER BY created_at, item_id) - qty_ordered AS ahead
    FROM sales_order_item
    WHERE product_type = 'simple' AND sku IS NOT NULL AND qty_ordered > 0
        AND order_id IN (
            SELECT entity_id FROM sales_order WHERE state IN ('new', 'processing', 'holded')
        )
)
SELECT item_id, order_id, sku,
    least(qty_ordered, greatest(coalesce(on_hand, 0) - ahead, 0))::DECIMAL(12, 4) AS allocated,
    (qty_ordered - allocated)::DECIMAL(12, 4) AS backordered
FROM queue
LEFT JOIN {{salable_quantity}} USING (sku)
