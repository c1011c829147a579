-- The skus classed by their cumulative share of revenue.
WITH earning AS (
    SELECT sku, sum(base_row_total) AS revenue
    FROM {{standing_items}}
    GROUP BY sku
    HAVING revenue > 0
)
SELECT sku, revenue, row_number() OVER best_first AS revenue_rank,
    sum(revenue) OVER best_first AS cumulative_revenue,
    CASE
        WHEN 100 * (cumulative_revenue - revenue) < 80 * sum(revenue) OVER () THEN 'A'
        WHEN 100 * (cumulative_revenue - revenue) < 95 * sum(revenue) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM earning
WINDOW best_first AS (ORDER BY revenue DESC, sku)
