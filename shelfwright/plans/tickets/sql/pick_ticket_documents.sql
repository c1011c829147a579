-- One document per accepted file and ticket number.
WITH grouped AS (
    SELECT file_name, pick_ticket_number,
        arg_max(fields, record_no) FILTER (record_type = 'PTH') AS h,
        list({
            line_number: TRY_CAST(fields[4] AS INT),
            sku: fields[6],
            units: TRY_CAST(fields[11] AS INT)
        } ORDER BY record_no) FILTER (record_type = 'PTD') AS lines
    FROM {{accepted_records}}
    GROUP BY file_name, pick_ticket_number
)
SELECT file_name, pick_ticket_number, h[4] AS order_number,
    strptime(h[6], '%m/%d/%Y')::DATE AS order_date,
    CASE WHEN h IS NOT NULL THEN {
        name: bare[13], street: bare[14], city: bare[15], state: h[16], country: h[17], zip: h[18]
    } END AS customer,
    CASE WHEN h IS NOT NULL THEN {
        name: bare[20], street: bare[21], city: bare[22], state: h[23], country: h[24], zip: h[25]
    } END AS recipient,
    h[33] AS shipping_method, (h IS NOT NULL)::INT AS store, 1 AS channel,
    coalesce(lines, []) AS line_items
FROM (SELECT *, list_transform(h, lambda field: replace(field, '"', '')) AS bare FROM grouped)
