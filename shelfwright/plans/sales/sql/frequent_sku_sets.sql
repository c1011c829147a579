-- The sets of skus that are in at least ten baskets and in one in a thousand.
WITH RECURSIVE members AS (
    FROM {{basket_members}}
), singles AS (
    SELECT sku, list(order_id) AS orders,
        (SELECT greatest(10, ceil(count(DISTINCT order_id) / 1000)) FROM members) AS needed
    FROM members
    GROUP BY sku
), sets AS (
    SELECT [sku] AS skus, orders FROM singles WHERE len(orders) >= needed
    UNION ALL
    SELECT s.skus || [one.sku], list_intersect(s.orders, one.orders)
    FROM sets s
    JOIN singles one ON one.sku > s.skus[-1]
    WHERE len(one.orders) >= needed AND len(list_intersect(s.orders, one.orders)) >= needed
)
SELECT skus, len(skus)::INT AS set_size, len(orders) AS baskets FROM sets WHERE len(skus) > 1
