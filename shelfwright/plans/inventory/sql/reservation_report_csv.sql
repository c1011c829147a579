-- The reservation report as its CSV shows it.
SELECT * REPLACE (
    format('{:,}', quantity) AS quantity, format('{:,}', reserved_quantity) AS reserved_quantity
)
FROM {{reservation_report}}
