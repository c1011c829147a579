-- Twenty steps of weighted PageRank over the skus that share at least two baskets.
WITH RECURSIVE members AS (
    FROM {{basket_members}}
), arcs AS (
    SELECT a.sku, b.sku AS target, count(*) / sum(count(*)) OVER (PARTITION BY a.sku) AS share
    FROM members a
    JOIN members b ON a.order_id = b.order_id AND a.sku <> b.sku
    GROUP BY a.sku, b.sku
    HAVING count(*) >= 2
), nodes AS (
    SELECT sku, count(*) AS neighbours, 1 / count(*) OVER () AS even FROM arcs GROUP BY sku
), scores AS (
    SELECT 0 AS step, sku, even, even AS score FROM nodes
    UNION ALL
    SELECT step + 1, target, even, 0.15 * even + 0.85 * sum(score * share)
    FROM scores
    JOIN arcs USING (sku)
    WHERE step < 20
    GROUP BY step, target, even
)
SELECT sku, neighbours, score FROM nodes JOIN scores USING (sku) WHERE step = 20
