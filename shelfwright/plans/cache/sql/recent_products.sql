-- The skus among the 100 newest simple items at the start of July 2024.
SELECT sku, count(*) AS item_count, max(created_at) AS last_sold_at
FROM (
    SELECT * FROM sales_order_item
    WHERE product_type = 'simple' AND created_at <= TIMESTAMP '2024-07-01'
    ORDER BY created_at DESC, order_id, item_id
    LIMIT 100
)
WHERE sku IS NOT NULL
GROUP BY sku
