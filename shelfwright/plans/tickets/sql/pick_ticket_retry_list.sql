-- The submitted tickets that were never accepted.
WITH answers AS (
    SELECT DISTINCT * FROM api_call WHERE route = 'picktickets' AND call_key IS NOT NULL
)
SELECT call_key AS pick_ticket_number, count(*) OVER ticket AS attempts,
    min(called_at) OVER ticket AS first_attempt_at, called_at AS last_attempt_at,
    file_name, status_code, reason
FROM answers
WHERE call_key NOT IN (SELECT call_key FROM answers WHERE status_code BETWEEN 200 AND 299)
WINDOW ticket AS (PARTITION BY call_key)
QUALIFY row_number() OVER (PARTITION BY call_key ORDER BY called_at DESC, call_id DESC) = 1
