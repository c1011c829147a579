-- The faulty ticket files, each with its first fault.
WITH judged AS (
    SELECT file_name, record_no,
        CASE
            WHEN len(fields) < CASE record_type WHEN 'PTH' THEN 33 WHEN 'PTD' THEN 11 ELSE 3 END
                THEN 'SHORT_RECORD'
            WHEN record_type = 'PTH' AND NOT (
                regexp_full_match(fields[6], '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                AND coalesce(year(try_strptime(fields[6], '%m/%d/%Y')), 0) > 0
            ) THEN 'BAD_DATE'
            WHEN record_type = 'PTD' AND NOT list_bool_and(list_transform(
                [fields[4], fields[11]],
                lambda n: regexp_full_match(n, ' *[+-]?[0-9]+ *') AND TRY_CAST(n AS INT) IS NOT NULL
            )) THEN 'BAD_INT'
        END AS reason
    FROM {{pick_ticket_records}}
)
SELECT file_name, arg_min(reason, record_no) AS reason, min(record_no) AS record_no
FROM judged
WHERE reason IS NOT NULL
GROUP BY file_name
UNION ALL
SELECT file_name, 'EMPTY_FILE', NULL
FROM {{pick_ticket_file_actions}} ANTI JOIN judged USING (file_name)
WHERE action = 'archive'
