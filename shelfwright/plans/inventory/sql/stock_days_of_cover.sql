-- How many days the salable stock lasts at the pace of the four weeks before July 2024.
SELECT sku, sum(qty_ordered) AS units_sold, salable,
    28 * greatest(salable, 0)::DOUBLE / units_sold::DOUBLE AS days_of_cover
FROM sales_order_item
JOIN {{salable_quantity}} USING (sku)
WHERE product_type = 'simple' AND created_at::DATE BETWEEN DATE '2024-06-03' AND DATE '2024-06-30'
GROUP BY sku, salable
HAVING units_sold > 0
