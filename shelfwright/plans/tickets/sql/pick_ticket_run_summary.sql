-- What each upload run has to handle.
WITH per_file AS (
    SELECT file_name, count(*) AS tickets FROM {{pick_ticket_documents}} GROUP BY file_name
)
SELECT run_at,
    count(*) FILTER (action = 'archive') AS ticket_files,
    count(*) FILTER (action = 'delete') AS marker_files,
    count(*) FILTER (action = 'ignore') AS ignored_entries,
    count(reason) AS rejected_files,
    coalesce(sum(tickets), 0)::BIGINT AS tickets
FROM {{upload_runs}}
JOIN {{pick_ticket_file_actions}} USING (file_name)
LEFT JOIN {{pick_ticket_file_rejects}} USING (file_name)
LEFT JOIN per_file USING (file_name)
GROUP BY run_at
