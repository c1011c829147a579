-- The pairs of skus that share at least three baskets.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY sku) AS support FROM {{basket_members}}
)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS baskets,
    count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.support * b.support) AS lift
FROM members a
JOIN members b ON a.order_id = b.order_id AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.support, b.support
HAVING baskets >= 3
