-- Every record of every ticket file, split into fields.
WITH files AS (
    SELECT name, regexp_replace(content, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS text
    FROM export_file
    WHERE NOT is_dir AND contains(name, 'PT_WSI')
), lines AS (
    SELECT name, unnest(records) AS record, generate_subscripts(records, 1) AS number
    FROM (SELECT name, string_split(text, chr(10)) AS records FROM files WHERE text <> '')
)
SELECT name AS file_name, number::INT AS record_no, fields[1] AS record_type,
    fields[3] AS pick_ticket_number, fields
FROM (SELECT *, string_split(regexp_replace(record, '\r$', ''), ',') AS fields FROM lines)
