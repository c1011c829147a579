-- Per sku, the prices charged against the catalog's price.
SELECT sku, price AS catalog_price,
    count(*) AS item_count,
    count(*) FILTER (base_price <> price) AS differing_items,
    min(base_price) AS lowest_price,
    max(base_price) AS highest_price,
    round(sum((price - base_price) * qty_ordered), 2)::DECIMAL(38, 2) AS overstated_amount
FROM sales_order_item
JOIN {{product_view}} USING (sku)
WHERE parent_item_id IS NULL AND base_price IS NOT NULL AND qty_ordered IS NOT NULL
GROUP BY sku, price
