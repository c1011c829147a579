-- Each week's ten best-selling skus.
WITH ranked AS (
    SELECT date_trunc('week', created_at)::DATE AS week_start, sku, sum(qty_ordered) AS units,
        (row_number() OVER (PARTITION BY week_start ORDER BY units DESC, sku))::INT AS sales_rank
    FROM {{standing_items}}
    WHERE product_type = 'simple' AND qty_ordered > 0
    GROUP BY week_start, sku
)
SELECT r.week_start, r.sales_rank, r.sku, p.name, r.units, earlier.sales_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked earlier ON earlier.sku = r.sku AND earlier.week_start = r.week_start - 7
LEFT JOIN {{product_view}} p ON p.sku = r.sku
WHERE r.sales_rank <= 10
