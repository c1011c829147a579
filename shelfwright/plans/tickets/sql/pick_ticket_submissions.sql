-- Each ticket with the outcome of the warehouse's latest answer to it.
SELECT t.file_name, pick_ticket_number, order_number, len(line_items) AS line_count,
    coalesce(list_sum(list_transform(line_items, lambda line: line.units)), 0)::BIGINT AS units,
    CASE
        WHEN call_id IS NULL THEN 'pending'
        WHEN status_code BETWEEN 200 AND 299 THEN 'created'
        ELSE 'failed'
    END AS outcome,
    CASE WHEN outcome = 'failed' THEN a.reason END AS reason
FROM {{pick_ticket_documents}} t
LEFT JOIN api_call a
    ON route = 'picktickets' AND a.file_name = t.file_name AND call_key = pick_ticket_number
QUALIFY row_number() OVER (
    PARTITION BY t.file_name, pick_ticket_number ORDER BY called_at DESC, call_id DESC
) = 1
