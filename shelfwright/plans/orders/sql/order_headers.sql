-- One header per paid order.
SELECT o.entity_id AS id, increment_id AS order_number, state, status,
    shipping_description AS shipping, p.method AS payment_method,
    round(base_grand_total, 2)::DECIMAL(20, 2) AS order_total,
    round(base_shipping_amount, 2)::DECIMAL(20, 2) AS shipping_total,
    created_at, updated_at
FROM sales_order o
JOIN sales_order_payment p ON p.parent_id = o.entity_id
QUALIFY row_number() OVER (PARTITION BY o.entity_id ORDER BY p.entity_id) = 1
