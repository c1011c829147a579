-- Each sold line with its shares of the order's amounts, its cost and its margin.
WITH products AS (
    SELECT sku, category, cost FROM {{product_flat_table}}
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY entity_id) = 1
), costed AS (
    SELECT i.*, category, qty_ordered::DECIMAL(38, 4) * cost AS own_cost
    FROM sales_order_item i LEFT JOIN products USING (sku)
), costs AS (
    SELECT l.item_id, round(if(
        count(c.item_id) = 0,
        any_value(l.own_cost),
        if(count(c.own_cost) = count(*), sum(c.own_cost), NULL)
    ), 2)::DECIMAL(30, 2) AS cost
    FROM costed l LEFT JOIN costed c ON c.parent_item_id = l.item_id
    GROUP BY l.item_id
), lines AS (
    SELECT item_id, order_id, o.created_at::DATE AS order_date, sku, category,
        coalesce(base_row_total, 0) AS revenue,
        [base_discount_amount, base_shipping_amount, base_tax_amount] AS amounts,
        if(
            max(base_row_total) OVER (PARTITION BY order_id) > 0,
            (greatest(base_row_total, 0)::DECIMAL(38, 4) * 10000)::HUGEINT,
            1
        ) AS share_weight
    FROM costed JOIN sales_order o ON o.entity_id = order_id
    WHERE parent_item_id IS NULL AND state IS DISTINCT FROM 'canceled'
), reached AS (
    SELECT *,
        sum(share_weight) OVER (PARTITION BY order_id ORDER BY item_id) AS so_far,
        sum(share_weight) OVER (PARTITION BY order_id) AS whole,
        [(coalesce(a, 0)::DECIMAL(38, 4) * 10000)::HUGEINT FOR a IN amounts] AS units
    FROM lines
), shared AS (
    SELECT *, [
        (sign(u) * (
            (abs(u) * so_far + 50 * whole) // (100 * whole)
            - (abs(u) * (so_far - share_weight) + 50 * whole) // (100 * whole)
        ))::DECIMAL(30, 0) * 0.01
        FOR u IN units
    ]::DECIMAL(20, 2)[] AS shares
    FROM reached
)
SELECT item_id, order_id, order_date, sku, category, revenue,
    shares[1] AS discount, shares[2] AS shipping, shares[3] AS tax, cost,
    (revenue::DECIMAL(38, 4) + shares[1] - cost)::DECIMAL(38, 4) AS margin
FROM shared JOIN costs USING (item_id)
