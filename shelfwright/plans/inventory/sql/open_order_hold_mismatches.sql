-- The skus of open orders for which more or less is held than was ordered.
WITH open_orders AS (
    SELECT entity_id AS order_id, increment_id AS order_number
    FROM sales_order
    WHERE state IN ('new', 'processing', 'holded') AND increment_id IS NOT NULL
), wanted AS (
    SELECT order_number, sku, sum(qty_ordered) AS units
    FROM sales_order_item
    JOIN open_orders USING (order_id)
    WHERE product_type = 'simple' AND sku IS NOT NULL AND qty_ordered > 0
    GROUP BY order_number, sku
), holds AS (
    SELECT order_number, sku, -sum(quantity) AS units
    FROM {{ledger_entries}}
    WHERE order_number IN (SELECT order_number FROM open_orders)
    GROUP BY order_number, sku
)
SELECT order_number, sku, coalesce(wanted.units, 0) AS ordered, coalesce(holds.units, 0) AS held,
    if(held < ordered, 'UNDER_HELD', 'OVER_HELD') AS finding
FROM wanted
FULL JOIN holds USING (order_number, sku)
WHERE held <> ordered
