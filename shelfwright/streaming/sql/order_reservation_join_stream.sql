-- Each order with the holds that were placed for it within ten minutes.
SELECT entity_id AS order_id, count(reservation_id) AS reservations,
    coalesce(sum(quantity), 0) AS reserved, min(r.created_at) AS first_reserved_at
FROM sales_order o
LEFT JOIN {{ledger_entries}} r
    ON order_number = increment_id AND event_type = 'order_placed'
    AND r.created_at BETWEEN o.created_at AND o.created_at + INTERVAL 10 MINUTE
GROUP BY entity_id
