-- The orders whose total disagrees with their lines or payments.
WITH totals AS (
    SELECT o.entity_id AS order_id, state,
        coalesce(base_grand_total, 0)::DECIMAL(38, 4) AS grand_total,
        (SELECT coalesce(sum(base_row_total), 0) FROM sales_order_item WHERE order_id = o.entity_id)
            + coalesce(base_shipping_amount, 0)
            + coalesce(base_tax_amount, 0)
            + coalesce(base_discount_amount, 0) AS computed_total,
        coalesce(
            (SELECT sum(base_amount_paid) FROM sales_order_payment WHERE parent_id = o.entity_id), 0
        ) AS paid_total
    FROM sales_order o
)
SELECT order_id, grand_total, computed_total, paid_total,
    abs(grand_total - computed_total) > 0.01 AS total_mismatch,
    coalesce(state IN ('complete', 'closed'), false) AND abs(grand_total - paid_total) > 0.01
        AS payment_mismatch
FROM totals
WHERE total_mismatch OR payment_mismatch
