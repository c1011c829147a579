-- The records of the files without a fault.
FROM {{pick_ticket_records}} ANTI JOIN {{pick_ticket_file_rejects}} USING (file_name)
