-- The rows that lack a row they depend on.
SELECT 'sales_order_payment' AS source_table, entity_id AS row_id, 'sales_order' AS missing_table
FROM sales_order_payment p ANTI JOIN sales_order o ON o.entity_id = p.parent_id
UNION ALL
SELECT 'sales_order_address', entity_id, 'sales_order'
FROM sales_order_address a ANTI JOIN sales_order o ON o.entity_id = a.parent_id
UNION ALL
SELECT 'sales_order_item', item_id, 'sales_order'
FROM sales_order_item i ANTI JOIN sales_order o ON o.entity_id = i.order_id
UNION ALL
SELECT 'sales_order', entity_id, 'sales_order_payment'
FROM sales_order o ANTI JOIN sales_order_payment p ON o.entity_id = p.parent_id
UNION ALL
SELECT 'sales_order', entity_id, 'sales_order_address'
FROM sales_order o ANTI JOIN sales_order_address a ON o.entity_id = a.parent_id
UNION ALL
SELECT 'sales_order', entity_id, 'sales_order_item'
FROM sales_order o ANTI JOIN sales_order_item i ON o.entity_id = i.order_id
UNION ALL
SELECT 'sales_order_item', item_id, 'catalog_product_entity'
FROM sales_order_item ANTI JOIN catalog_product_entity USING (sku)
WHERE product_type = 'simple'
UNION ALL
SELECT 'inventory_reservation', reservation_id, 'catalog_product_entity'
FROM inventory_reservation ANTI JOIN catalog_product_entity USING (sku)
