-- The tickets whose recipient isn't their order's.
WITH compared AS (
    SELECT file_name, pick_ticket_number, order_id, unnest(range(6)) AS place,
        unnest(['name', 'street', 'city', 'state', 'country', 'zip']) AS field,
        unnest([
            [recipient.name, name], [recipient.street, street], [recipient.city, city],
            [recipient.state, state], [recipient.country, country], [recipient.zip, zip]
        ]) AS sides
    FROM {{pick_ticket_documents}}
    JOIN {{numbered_orders}} USING (order_number)
    JOIN {{order_addresses}} USING (order_id)
    WHERE address_type = 'shipping'
)
SELECT file_name, pick_ticket_number, order_id, list(field ORDER BY place) AS differing_fields
FROM compared
WHERE list_unique(list_transform(
    sides,
    lambda text: lower(trim(regexp_replace(replace(text, '"', ''), '[ \t\r\n]+', ' ', 'g'), ' '))
)) = 2
GROUP BY file_name, pick_ticket_number, order_id
