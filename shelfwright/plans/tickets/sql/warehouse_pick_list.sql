-- The units to pick per upload run and sku.
WITH counted AS (
    FROM {{pick_ticket_documents}}
    JOIN {{upload_runs}} USING (file_name)
    QUALIFY row_number() OVER (
        PARTITION BY run_at, pick_ticket_number ORDER BY modified_at DESC, file_name DESC
    ) = 1
)
SELECT run_at, sku, sum(units)::BIGINT AS units, count(DISTINCT pick_ticket_number) AS tickets,
    name, upc
FROM (SELECT run_at, pick_ticket_number, unnest(line_items, recursive := true) FROM counted)
LEFT JOIN {{product_view}} USING (sku)
GROUP BY run_at, sku, name, upc
