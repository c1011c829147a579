-- The simple items of readable orders, with their products.
SELECT item_id, order_id, sku, round(qty_ordered)::INT AS quantity, name, price, description, upc
FROM sales_order_item
JOIN {{product_view}} USING (sku)
WHERE product_type = 'simple'
    AND order_id IN (SELECT id FROM {{order_headers}})
    AND order_id NOT IN (SELECT order_id FROM {{order_rejects}})
