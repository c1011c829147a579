-- Each ledger entry with its sku's balance and lowest balance so far.
WITH balances AS (
    SELECT *, sum(quantity) OVER (PARTITION BY sku ORDER BY created_at, reservation_id) AS balance
    FROM inventory_reservation
)
SELECT reservation_id, sku, balance,
    min(balance) OVER (PARTITION BY sku ORDER BY created_at, reservation_id) AS lowest_balance
FROM balances
