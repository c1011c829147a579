-- Orders, revenue and shipping by month, country and payment method, with subtotals.
WITH orders AS (
    SELECT date_trunc('month', created_at)::DATE AS order_month,
        base_grand_total, base_shipping_amount,
        coalesce(a.country, '') AS country, coalesce(h.payment_method, '') AS payment_method
    FROM sales_order o
    LEFT JOIN (SELECT id, payment_method FROM {{order_headers}}) h ON h.id = o.entity_id
    LEFT JOIN {{order_addresses}} a ON a.order_id = o.entity_id AND address_type = 'shipping'
    WHERE o.state IS DISTINCT FROM 'canceled'
)
SELECT (3 - grouping(order_month) - grouping(country) - grouping(payment_method))::INT AS depth,
    order_month, country, payment_method, count(*) AS order_count,
    coalesce(sum(base_grand_total), 0) AS revenue,
    coalesce(sum(base_shipping_amount), 0) AS shipping_total
FROM orders
GROUP BY ROLLUP (order_month, country, payment_method)
