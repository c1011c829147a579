-- The skus among the 100 newest simple items at every half hour.
WITH sold AS (
    SELECT sku, created_at,
        row_number() OVER (ORDER BY created_at, order_id DESC, item_id DESC) AS number,
        time_bucket(INTERVAL 30 MINUTE, created_at - INTERVAL 1 MICROSECOND) + INTERVAL 30 MINUTE
            AS first_run
    FROM sales_order_item
    WHERE product_type = 'simple'
), runs AS (
    SELECT unnest(generate_series(min(first_run), max(first_run), INTERVAL 30 MINUTE)) AS run_at
    FROM sold
), seen AS (
    SELECT run_at, unnest(generate_series(newest - 99, newest)) AS number
    FROM runs
    ASOF JOIN (SELECT created_at, max(number) AS newest FROM sold GROUP BY created_at)
        ON run_at >= created_at
)
SELECT run_at, sku, count(*) AS item_count
FROM seen
JOIN sold USING (number)
WHERE sku IS NOT NULL
GROUP BY run_at, sku
