-- The headers with a comma inside quotes, split at the other commas only.
WITH headers AS (
    SELECT *,
        regexp_extract_all(',' || array_to_string(fields, ','), ',((?:[^,"]|"[^"]*"?)*)', 1) AS h
    FROM {{accepted_records}}
    WHERE record_type = 'PTH'
)
SELECT file_name, record_no, h[3] AS pick_ticket_number,
    (len(fields) - len(h))::INT AS quoted_commas,
    fields[33] AS sent_shipping_method, h[33] AS shipping_method,
    {name: bare[13], street: bare[14], city: bare[15], state: h[16], country: h[17], zip: h[18]}
        AS customer,
    {name: bare[20], street: bare[21], city: bare[22], state: h[23], country: h[24], zip: h[25]}
        AS recipient
FROM (SELECT *, list_transform(h, lambda field: replace(field, '"', '')) AS bare FROM headers)
WHERE quoted_commas > 0
