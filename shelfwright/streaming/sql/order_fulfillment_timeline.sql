-- Each order with the times at which it passed the ledger, the export and the warehouse.
WITH ledger AS (
    SELECT order_number,
        min(created_at) FILTER (event_type = 'order_placed') AS reserved_at,
        min(created_at) FILTER (event_type = 'shipment_created') AS shipped_at,
        min(created_at) FILTER (event_type = 'order_canceled') AS released_at
    FROM {{ledger_entries}}
    GROUP BY order_number
), per_ticket AS (
    SELECT order_number, min(f.modified_at) AS exported_at, min(called_at) AS accepted_at
    FROM {{pick_ticket_documents}} d
    JOIN export_file f ON f.name = d.file_name
    LEFT JOIN api_call a
        ON a.file_name = d.file_name AND call_key = pick_ticket_number
        AND route = 'picktickets' AND status_code BETWEEN 200 AND 299
    GROUP BY order_number, pick_ticket_number
), warehouse AS (
    SELECT order_number, min(exported_at) AS exported_at,
        if(count(accepted_at) = count(*), max(accepted_at), NULL) AS handed_over_at,
        count(*) AS sent, count(accepted_at) AS taken
    FROM per_ticket
    GROUP BY order_number
)
SELECT entity_id AS order_id, increment_id AS order_number, created_at AS placed_at,
    reserved_at, exported_at, handed_over_at, shipped_at, released_at,
    coalesce(sent, 0) AS tickets, coalesce(taken, 0) AS accepted_tickets,
    coalesce(state = 'canceled' AND taken > 0, false) AS recall
FROM sales_order
LEFT JOIN ledger l ON l.order_number = increment_id
LEFT JOIN warehouse w ON w.order_number = increment_id
