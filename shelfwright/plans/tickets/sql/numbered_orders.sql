-- The order that stands for each order number.
SELECT increment_id AS order_number, entity_id AS order_id, created_at
FROM sales_order
QUALIFY row_number() OVER (PARTITION BY increment_id ORDER BY entity_id) = 1
