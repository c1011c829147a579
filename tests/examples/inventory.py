from shelfwright.plans.inventory.audits import (
    open_order_hold_mismatches,
    sku_oversold_periods,
)
from shelfwright.plans.inventory.ledger import (
    reservation_aging,
    reservation_running_balance,
)
from shelfwright.plans.inventory.report import reservation_report
from shelfwright.plans.inventory.stock import (
    open_order_stock_allocation,
    salable_quantity,
    stock_days_of_cover,
)
from tests.examples import TICK, ago, example
from tests.support.rows import (
    TWO_HOURS_AGO,
    NOW,
    item,
    order,
    product,
    product_value,
    reservation,
    stock,
)


@example(reservation_aging)
def a_band_includes_its_lower_bound():
    duplicate_key_metadata = (
        '{"event_type": {"k": 1, "k": 2}, "object_increment_id": "9"}'
    )
    return [
        reservation("a", -1, "1", created_at=ago(days=2) + TICK),
        reservation("a", -2, "2", created_at=ago(days=2)),
        reservation("a", -4, "3", created_at=ago(days=14) + TICK),
        [reservation("a", -9, "4", created_at=ago(days=14)), reservation("a", 1, "4")],
        [reservation("a", 50, "5"), reservation("a", 8, "4", created_at=NOW + TICK)],
        reservation("a", -7, metadata='{"object_increment_id": 6}'),
        reservation("b", -0.5, metadata=duplicate_key_metadata),
    ], [("a", 4, ago(days=14), 1, 6, 8), ("b", 1, TWO_HOURS_AGO, 0.5, 0, 0)]


@example(reservation_running_balance)
def time_comes_before_id():
    return [
        reservation("a", 5, reservation_id=1, created_at=NOW),
        [
            reservation("a", -2, reservation_id=reservation_id)
            for reservation_id in (3, 2)
        ],
        reservation("A", 1, reservation_id=4),
    ], [(2, "a", -2, -2), (3, "a", -4, -4), (1, "a", 1, -4), (4, "A", 1, 1)]


@example(reservation_report)
def status_rows_and_reservations_multiply():
    return [
        [*product(1, "07", status=1), product_value(1, "status", 2, store_id=1)],
        [*product(2, "7a", status=1), stock(1, 2.5, None), stock(1, 0), stock(2, 1)],
        [reservation("07", -1.5), reservation("07", -1.5), reservation("7a", -1)],
    ], [("07", 3, -2, None, 1), ("07", 3, -2, None, 2)] * 2


@example(open_order_stock_allocation)
def the_earlier_line_is_served_first():
    return [
        [
            *product(1, "a"),
            stock(1, 2),
            stock(1, 1.5),
            order(1),
            order(2, state="complete"),
        ],
        [item(1, "a", 3, item_id=1, created_at=NOW), item(1, "a", 2, item_id=2)],
        [item(2, "a", 9, item_id=0), item(1, "unknown", 1, item_id=3), item(1, "a", 0)],
    ], [(2, 1, "a", 2, 0), (1, 1, "a", 1.5, 1.5), (3, 1, "unknown", 0, 1)]


@example(salable_quantity)
def each_row_counts_once_for_the_first_product_of_a_sku():
    return [
        [
            *product(1, "a", status=1),
            product_value(1, "status", 1),
            *product(2, "a", status=2),
        ],
        [stock(1, 2), stock(1, 2), stock(1, None), stock(2, 99), *product(3, "b")],
        [reservation("a", -4.5), reservation("unknown", -1)],
    ], [("a", 4, -4.5, -0.5, True), ("b", 0, 0, 0, False)]


@example(stock_days_of_cover)
def sales_count_for_28_whole_days():
    sale_times = {1: ago(days=28), 6: NOW - TICK, 50: ago(days=28) - TICK, 70: NOW}
    return [
        [
            *product(1, "a"),
            *product(2, "b"),
            stock(1, 4),
            item(1, "b"),
            item(1, "unknown"),
        ],
        [item(1, "a", units, created_at=ts) for units, ts in sale_times.items()],
        [reservation("a", -1), reservation("b", -1)],
    ], [("a", 7, 3, 12), ("b", 1, -1, 0)]


@example(open_order_hold_mismatches)
def holds_are_compared_per_sku():
    return [
        [order(1), order(2, state="complete"), item(2, "short")],
        [item(1, "right", 2), reservation("right", -3), reservation("right", 1)],
        [item(1, "short", 2), reservation("short", -1), reservation("extra", -1)],
    ], [
        ("000000001", "short", 2, 1, "UNDER_HELD"),
        ("000000001", "extra", 0, 1, "OVER_HELD"),
    ]


@example(sku_oversold_periods)
def reserving_all_the_stock_is_not_overselling():
    entries = enumerate([-2, -1, -2, 3, -1])
    return [
        [*product(1, "a"), stock(1, 2)],
        [
            reservation("a", qty, reservation_id=i, created_at=ago(days=9 - i))
            for i, qty in entries
        ],
    ], [("a", 1, ago(days=8), ago(days=6), 3), ("a", 4, ago(days=5), None, 1)]
