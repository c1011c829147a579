-- The items with a sku whose order exists and isn't canceled.
FROM sales_order_item
WHERE sku IS NOT NULL
    AND order_id IN (SELECT entity_id FROM sales_order WHERE state IS DISTINCT FROM 'canceled')
