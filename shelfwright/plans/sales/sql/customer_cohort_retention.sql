-- Each month's new buyers over later months.
WITH orders AS (
    SELECT lower(trim(customer_email, ' ')) AS buyer, created_at, base_grand_total,
        date_trunc('month', min(created_at) OVER (PARTITION BY buyer))::DATE AS cohort_month
    FROM sales_order
    WHERE buyer <> '' AND state IS DISTINCT FROM 'canceled'
), cohorts AS (
    SELECT cohort_month, count(DISTINCT buyer) AS size FROM orders GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, created_at::DATE)::INT AS months_later,
    count(DISTINCT buyer) AS buyers, coalesce(sum(base_grand_total), 0) AS revenue,
    buyers / size AS retention
FROM orders
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_later, size
