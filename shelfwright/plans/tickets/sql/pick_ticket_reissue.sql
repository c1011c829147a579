-- A new ticket for each readable order that is stuck without one.
WITH methods AS (
    SELECT shipping, shipping_method
    FROM {{pick_ticket_documents}}
    JOIN (
        SELECT DISTINCT increment_id AS order_number, shipping_description AS shipping
        FROM sales_order
    ) USING (order_number)
    WHERE shipping_method <> ''
    GROUP BY shipping, shipping_method
    QUALIFY row_number() OVER (PARTITION BY shipping ORDER BY count(*) DESC, shipping_method) = 1
), due AS (
    SELECT *, [
        {
            'name': regexp_replace(coalesce(a.name, ''), '[,"\r\n]', ' ', 'g'),
            'street': regexp_replace(coalesce(a.street, ''), '[,"\r\n]', ' ', 'g'),
            'city': regexp_replace(coalesce(a.city, ''), '[,"\r\n]', ' ', 'g'),
            'state': regexp_replace(coalesce(a.state, ''), '[,"\r\n]', ' ', 'g'),
            'country': regexp_replace(coalesce(a.country, ''), '[,"\r\n]', ' ', 'g'),
            'zip': regexp_replace(coalesce(a.zip, ''), '[,"\r\n]', ' ', 'g')
        }
        FOR a IN [customer, recipient]
    ] AS addresses
    FROM {{order_documents}}
    WHERE id IN (SELECT order_id FROM {{orders_awaiting_warehouse}} WHERE stage = 'NO_TICKET')
)
SELECT id AS order_id, 'R' || id AS pick_ticket_number,
    regexp_replace(order_number, '[,"\r\n]', ' ', 'g') AS order_number,
    created_at::DATE AS order_date, addresses[1] AS customer, addresses[2] AS recipient,
    regexp_replace(coalesce(shipping_method, ''), '[,"\r\n]', ' ', 'g') AS shipping_method,
    list_transform(line_items, lambda line, place: {
        'line_number': place::INT,
        'sku': regexp_replace(line.sku, '[,"\r\n]', ' ', 'g'),
        'units': line.quantity
    }) AS line_items
FROM due LEFT JOIN methods USING (shipping)
