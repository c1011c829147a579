-- The orders in processing that hadn't reached the warehouse after a day, as July 2024 began.
SELECT entity_id AS order_id, increment_id AS order_number,
    if(count(pick_ticket_number) = 0, 'NO_TICKET', 'NOT_ACCEPTED') AS stage,
    (epoch_us(TIMESTAMP '2024-07-01') - epoch_us(created_at)) // 3600000000 AS hours_waiting
FROM sales_order
LEFT JOIN {{pick_ticket_documents}} t ON t.order_number = increment_id
LEFT JOIN api_call
    ON route = 'picktickets' AND call_key = pick_ticket_number AND status_code BETWEEN 200 AND 299
WHERE state = 'processing' AND created_at <= TIMESTAMP '2024-06-30'
    AND entity_id IN (SELECT order_id FROM sales_order_item WHERE product_type = 'simple')
GROUP BY entity_id, increment_id, created_at
HAVING count(call_id) = 0
