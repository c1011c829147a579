-- The orders that repeat their buyer's basket within ten minutes.
WITH lines AS (
    SELECT order_id, sku, sum(qty_ordered) AS units
    FROM sales_order_item
    WHERE product_type = 'simple' AND sku IS NOT NULL AND qty_ordered IS NOT NULL
    GROUP BY order_id, sku
), baskets AS (
    SELECT order_id, list(struct_pack(sku, units) ORDER BY sku) AS basket
    FROM lines
    GROUP BY order_id
)
SELECT order_id, lag(order_id) OVER alike AS previous_order_id,
    (epoch_us(created_at) - epoch_us(lag(created_at) OVER alike)) // 1000000 AS seconds_apart
FROM sales_order
JOIN baskets ON order_id = entity_id
WHERE trim(customer_email, ' ') <> '' AND relation_parent_id IS NULL
WINDOW alike AS (
    PARTITION BY lower(trim(customer_email, ' ')), basket ORDER BY created_at, order_id
)
QUALIFY created_at <= lag(created_at) OVER alike + INTERVAL 600 SECOND
