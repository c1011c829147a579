-- The skus whose units differ between a ticket's first and current version.
WITH versions AS (
    SELECT pick_ticket_number, file_name, line_items,
        first_value(file_name) OVER in_order AS first_file,
        last_value(file_name) OVER in_order AS current_file
    FROM {{pick_ticket_documents}}
    JOIN export_file ON name = file_name
    WINDOW in_order AS (
        PARTITION BY pick_ticket_number ORDER BY modified_at, file_name
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
)
SELECT pick_ticket_number, first_file, current_file, sku,
    sum(if(file_name = first_file, units, 0))::BIGINT AS first_units,
    sum(if(file_name = current_file, units, 0))::BIGINT AS current_units
FROM (SELECT * EXCLUDE (line_items), unnest(line_items, recursive := true) FROM versions)
GROUP BY pick_ticket_number, first_file, current_file, sku
HAVING first_units <> current_units
