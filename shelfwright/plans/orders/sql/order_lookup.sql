-- Each order request with its document, or why there is none.
WITH requests AS (
    SELECT DISTINCT call_id, call_key AS order_number FROM api_call WHERE route = 'orders'
), chosen AS (
    SELECT order_number, min(id) AS id FROM {{order_headers}} GROUP BY order_number
)
SELECT call_id, requests.order_number,
    CASE
        WHEN d.id IS NOT NULL THEN 'found' WHEN reason IS NULL THEN 'not_found' ELSE 'unreadable'
    END AS outcome,
    reason,
    CASE WHEN d.id IS NOT NULL THEN d END AS document
FROM requests
LEFT JOIN chosen USING (order_number)
LEFT JOIN {{order_rejects}} r ON r.order_id = chosen.id
LEFT JOIN {{order_documents}} d ON d.id = chosen.id
