-- What is to become of each entry of the export folder.
SELECT name AS file_name,
    CASE
        WHEN is_dir THEN 'ignore'
        WHEN contains(name, 'PT_WSI') THEN 'archive'
        WHEN contains(name, 'PT_NO_UPDATE') THEN 'delete'
        ELSE 'ignore'
    END AS action,
    CASE WHEN action = 'archive' THEN 'PT_archive/' || name END AS archive_path
FROM export_file
