-- Each sku's demand in windows of six hours that start every three.
WITH placed AS (
    SELECT *, time_bucket(INTERVAL 3 HOUR, created_at) - to_hours(unnest([0, 3])) AS window_start
    FROM sales_order_item
    WHERE product_type = 'simple' AND sku IS NOT NULL
)
SELECT window_start, sku, count(*) AS item_count, coalesce(sum(qty_ordered), 0) AS units
FROM placed
GROUP BY window_start, sku
