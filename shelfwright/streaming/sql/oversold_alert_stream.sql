-- The skus that are reserved beyond their stock.
SELECT sku, coalesce(any_value(s.on_hand), 0) AS on_hand, sum(quantity) AS reserved,
    -(coalesce(any_value(s.on_hand), 0) + sum(quantity)) AS shortfall,
    max(created_at) AS last_entry_at
FROM inventory_reservation
LEFT JOIN {{salable_quantity}} s USING (sku)
GROUP BY sku
HAVING shortfall > 0
