-- The requests and different skus in the 36 hours before each full hour.
WITH placed AS (
    SELECT sku, date_trunc('hour', called_at) + to_hours(unnest(range(1, 37))) AS window_end
    FROM {{product_requests}}
    WHERE sku IS NOT NULL
)
SELECT window_end, count(*) AS requests, count(DISTINCT sku) AS distinct_skus
FROM placed
GROUP BY window_end
