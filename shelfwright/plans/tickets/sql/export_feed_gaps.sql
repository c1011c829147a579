-- The silences of more than three hours between two exports.
WITH signs AS (
    SELECT DISTINCT modified_at
    FROM export_file
    WHERE NOT is_dir AND (contains(name, 'PT_WSI') OR contains(name, 'PT_NO_UPDATE'))
)
SELECT lag(modified_at) OVER (ORDER BY modified_at) AS silent_from, modified_at AS silent_until,
    (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
FROM signs
QUALIFY silent_until > silent_from + INTERVAL 3 HOUR
