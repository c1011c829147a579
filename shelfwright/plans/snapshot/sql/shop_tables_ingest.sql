-- The rows, nulls and empty texts in every column of the shop's tables.
WITH tables AS (
    SELECT 'sales_order' AS table_name, coalesce(list(COLUMNS(*)::VARCHAR = ''), [])
    FROM sales_order
    UNION ALL BY NAME
    SELECT 'sales_order_payment' AS table_name, coalesce(list(COLUMNS(*)::VARCHAR = ''), [])
    FROM sales_order_payment
    UNION ALL BY NAME
    SELECT 'sales_order_address' AS table_name, coalesce(list(COLUMNS(*)::VARCHAR = ''), [])
    FROM sales_order_address
    UNION ALL BY NAME
    SELECT 'sales_order_item' AS table_name, coalesce(list(COLUMNS(*)::VARCHAR = ''), [])
    FROM sales_order_item
    UNION ALL BY NAME
    SELECT 'catalog_product_entity' AS table_name, coalesce(list(COLUMNS(*)::VARCHAR = ''), [])
    FROM catalog_product_entity
    UNION ALL BY NAME
    SELECT 'catalog_product_value' AS table_name, coalesce(list(COLUMNS(*)::VARCHAR = ''), [])
    FROM catalog_product_value
    UNION ALL BY NAME
    SELECT 'eav_attribute' AS table_name, coalesce(list(COLUMNS(*)::VARCHAR = ''), [])
    FROM eav_attribute
    UNION ALL BY NAME
    SELECT 'cataloginventory_stock_status' AS table_name,
        coalesce(list(COLUMNS(*)::VARCHAR = ''), [])
    FROM cataloginventory_stock_status
    UNION ALL BY NAME
    SELECT 'inventory_reservation' AS table_name, coalesce(list(COLUMNS(*)::VARCHAR = ''), [])
    FROM inventory_reservation
)
SELECT table_name, column_name, len(is_empty) AS row_count,
    len(is_empty) - list_count(is_empty) AS null_count,
    len(list_filter(is_empty, lambda empty: empty)) AS empty_count
FROM (UNPIVOT tables ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE is_empty)
