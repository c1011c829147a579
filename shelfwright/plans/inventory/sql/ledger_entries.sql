-- The reservations whose metadata names an order.
SELECT *,
    json_extract_string(details, '$.object_increment_id') AS order_number,
    json_extract_string(details, '$.event_type') AS event_type
FROM (SELECT *, if(json_valid(metadata), metadata, NULL) AS details FROM inventory_reservation)
WHERE json_type(details, '$.object_increment_id') = 'VARCHAR'
