-- Per order day, the seconds from an order to its first acceptance.
WITH latencies AS (
    SELECT created_at::DATE AS order_date,
        epoch_us(min(called_at)) - epoch_us(created_at) AS microseconds,
        microseconds // 1000000 - (microseconds % 1000000 < 0)::INT AS seconds
    FROM api_call a
    JOIN {{pick_ticket_documents}} t ON t.file_name = a.file_name AND pick_ticket_number = call_key
    JOIN {{numbered_orders}} USING (order_number)
    WHERE route = 'picktickets' AND status_code BETWEEN 200 AND 299
    GROUP BY order_id, created_at
), days AS (
    SELECT order_date, count(*) AS n, list(seconds ORDER BY seconds) AS sorted
    FROM latencies
    GROUP BY order_date
)
SELECT order_date, n AS order_count, sorted[(n + 1) // 2] AS median_seconds,
    sorted[(95 * n + 99) // 100] AS p95_seconds, sorted[n] AS max_seconds
FROM days
