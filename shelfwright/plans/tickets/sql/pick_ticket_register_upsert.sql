-- The current version of every ticket.
SELECT pick_ticket_number, file_name, modified_at, order_number, line_items,
    count(*) OVER ticket AS versions, min(modified_at) OVER ticket AS first_seen_at
FROM {{pick_ticket_documents}}
JOIN export_file ON name = file_name
WINDOW ticket AS (PARTITION BY pick_ticket_number)
QUALIFY row_number() OVER (ticket ORDER BY modified_at DESC, file_name DESC) = 1
