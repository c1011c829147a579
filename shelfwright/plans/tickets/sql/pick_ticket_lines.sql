-- Each detail record of an accepted file, with the main fields of its ticket's header.
SELECT file_name, record_no, pick_ticket_number, order_number, order_date, shipping_method,
    fields[4]::INT AS line_number, fields[6] AS sku, fields[11]::INT AS units
FROM {{accepted_records}}
JOIN {{pick_ticket_documents}} USING (file_name, pick_ticket_number)
WHERE record_type = 'PTD'
