-- What the reservations of finished orders lack to net to zero.
SELECT order_number, sku, count(*) AS entries, -sum(quantity) AS compensation
FROM {{ledger_entries}}
WHERE order_number IN (
    SELECT increment_id
    FROM sales_order
    GROUP BY increment_id
    HAVING count(*) = count(*) FILTER (state IN ('complete', 'closed', 'canceled'))
)
GROUP BY order_number, sku
HAVING compensation <> 0
