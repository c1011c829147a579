-- Gaps and repeats among the plain numeric order numbers.
WITH used AS (
    SELECT increment_id::BIGINT AS number, count(*) AS uses
    FROM sales_order
    WHERE regexp_full_match(increment_id, '[0-9]{1,18}')
    GROUP BY number
)
SELECT lag(number) OVER (ORDER BY number) + 1 AS first_number, number - 1 AS last_number,
    'gap' AS finding, 0::BIGINT AS order_count
FROM used
QUALIFY first_number <= last_number
UNION ALL
SELECT number, number, 'repeat', uses FROM used WHERE uses > 1
