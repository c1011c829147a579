-- The tickets that the warehouse accepted more than once.
SELECT call_key AS pick_ticket_number, count(DISTINCT call_id) AS acceptances,
    count(DISTINCT file_name) AS files,
    min(called_at) AS first_accepted_at, max(called_at) AS last_accepted_at
FROM api_call
WHERE route = 'picktickets' AND call_key IS NOT NULL AND status_code BETWEEN 200 AND 299
GROUP BY call_key
HAVING acceptances > 1
