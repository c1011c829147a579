-- The unbroken periods that each sku was cached.
WITH marked AS (
    SELECT *, coalesce(delivered_at >= lag(expires_at) OVER in_order, true) AS opens
    FROM {{cache_writes}}
    WINDOW in_order AS (PARTITION BY sku ORDER BY delivered_at, message_id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY sku ORDER BY delivered_at) AS period FROM marked
)
SELECT sku, min(delivered_at) AS cached_from, max(expires_at) AS expires_at, count(*) AS writes
FROM numbered
GROUP BY sku, period
