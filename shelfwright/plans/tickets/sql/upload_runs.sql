-- Each entry of the export folder with the upload run that handles it.
SELECT name AS file_name, modified_at,
    modified_at::DATE + to_hours(CASE
        WHEN modified_at::TIME <= TIME '09:00:00' THEN 9
        WHEN modified_at::TIME <= TIME '11:00:00' THEN 11
        WHEN modified_at::TIME <= TIME '21:00:00' THEN 21
        ELSE 33
    END) AS run_at
FROM export_file
