-- The items and different buyers of each sku, per month and overall.
WITH bought AS (
    SELECT sku, lower(trim(customer_email, ' ')) AS buyer,
        unnest([strftime(o.created_at, '%Y-%m'), 'all']) AS period
    FROM sales_order_item
    JOIN sales_order o ON entity_id = order_id
    WHERE product_type = 'simple' AND sku IS NOT NULL AND buyer <> ''
)
SELECT sku, period, count(*) AS item_count, count(DISTINCT buyer) AS buyers
FROM bought
GROUP BY sku, period
