-- The stretches in which a sku's reservations exceeded its stock.
WITH balances AS (
    SELECT sku, created_at, reservation_id,
        -(coalesce(on_hand, 0) + sum(quantity) OVER in_order) AS shortfall,
        lead(created_at) OVER in_order AS next_at, row_number() OVER in_order AS place
    FROM inventory_reservation
    LEFT JOIN {{salable_quantity}} USING (sku)
    WINDOW in_order AS (PARTITION BY sku ORDER BY created_at, reservation_id)
), oversold AS (
    SELECT *, place - row_number() OVER (PARTITION BY sku ORDER BY place) AS stretch
    FROM balances
    WHERE shortfall > 0
)
SELECT sku, arg_min(reservation_id, place) AS first_reservation_id,
    min(created_at) AS oversold_from, arg_max_null(next_at, place) AS oversold_until,
    max(shortfall) AS worst_shortfall
FROM oversold
GROUP BY sku, stretch
