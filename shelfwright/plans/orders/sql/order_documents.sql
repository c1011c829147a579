-- Every readable order as a nested document.
WITH labels AS (
    SELECT order_id, address_type, struct_pack(name, street, city, state, country, zip) AS label
    FROM {{order_addresses}}
), lines AS (
    SELECT order_id,
        list(struct_pack(name, sku, price, description, upc, quantity) ORDER BY item_id) AS items
    FROM {{order_line_items}}
    GROUP BY order_id
)
SELECT id, order_number, state, status, shipping, billed.label AS customer,
    shipped.label AS recipient, payment_method, order_total, shipping_total,
    lines.items AS line_items, created_at, updated_at
FROM {{order_headers}}
LEFT JOIN labels billed ON billed.order_id = id AND billed.address_type = 'billing'
LEFT JOIN labels shipped ON shipped.order_id = id AND shipped.address_type = 'shipping'
LEFT JOIN lines ON lines.order_id = id
WHERE id NOT IN (SELECT order_id FROM {{order_rejects}})
