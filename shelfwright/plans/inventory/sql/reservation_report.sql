-- Stock against each reservation, for products with a numeric sku.
SELECT e.sku, round(s.qty)::INT AS quantity, round(r.quantity)::INT AS reserved_quantity,
    s.stock_status, v.value_int AS enabled_status
FROM catalog_product_entity e
JOIN cataloginventory_stock_status s ON s.product_id = e.entity_id
JOIN {{product_values}} v ON v.entity_id = e.entity_id
JOIN inventory_reservation r ON r.sku = e.sku
WHERE regexp_full_match(e.sku, '[0-9]+') AND s.qty > 0 AND v.code = 'status'
