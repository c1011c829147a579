-- Each caller's runs of requests without a pause of half an hour.
WITH marked AS (
    SELECT *,
        coalesce(called_at >= lag(called_at) OVER in_order + INTERVAL 30 MINUTE, true) AS opens
    FROM (SELECT DISTINCT * FROM api_call)
    WHERE route IN ('orders', 'products') AND caller IS NOT NULL
    WINDOW in_order AS (PARTITION BY caller ORDER BY called_at, call_id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY caller ORDER BY called_at) AS session FROM marked
)
SELECT caller, min(called_at) AS first_call_at, max(called_at) AS last_call_at,
    count(*) FILTER (route = 'orders') AS order_lookups,
    count(*) FILTER (route = 'products') AS product_lookups
FROM numbered
GROUP BY caller, session
