-- What is still held of each sku at the start of July 2024, by age.
WITH holds AS (
    SELECT sku, -sum(quantity) AS size, min(created_at) FILTER (quantity < 0) AS since,
        TIMESTAMP '2024-07-01' - since AS age
    FROM {{ledger_entries}}
    WHERE created_at <= TIMESTAMP '2024-07-01'
    GROUP BY order_number, sku
    HAVING size > 0
)
SELECT sku, count(*) AS holds, min(since) AS oldest_hold_at,
    sum(if(age < INTERVAL 2 DAY, size, 0)) AS held_under_2_days,
    sum(if(age >= INTERVAL 2 DAY AND age < INTERVAL 14 DAY, size, 0)) AS held_2_to_14_days,
    sum(if(age >= INTERVAL 14 DAY, size, 0)) AS held_14_days_or_more
FROM holds
GROUP BY sku
