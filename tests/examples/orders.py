from shelfwright.plans.orders.audits import (
    order_double_submissions,
    order_edit_chains,
    order_number_audit,
    order_price_drift,
    order_total_reconciliation,
    shop_broken_references,
)
from shelfwright.plans.orders.documents import (
    order_addresses,
    order_line_items,
    order_rejects,
)
from shelfwright.plans.orders.lookup import order_lookup
from tests.examples import HOME_ADDRESS, TICK, ago, example
from tests.support.rows import (
    TWO_HOURS_AGO,
    NOW,
    address,
    call,
    item,
    order,
    payment,
    product,
    reservation,
)


@example(order_lookup)
def the_first_paid_order_of_a_number_answers():
    order_numbers = ["N", "000000004", "000000005", "n", None]
    header = (
        2,
        "N",
        "processing",
        "processing",
        "Ground",
        None,
        HOME_ADDRESS,
        "card",
        10,
        0,
    )
    document = (
        *header,
        [("Tent", "a", 5, None, None, 2)],
        TWO_HOURS_AGO,
        TWO_HOURS_AGO,
    )
    return [
        [order(order_id, increment_id="N") for order_id in (1, 2, 3)],
        [order(4), order(5), payment(2), payment(3), payment(4), address(2)],
        [*product(1, "a", name="Tent", price=5), item(2, "a", 2), item(4, "unknown")],
        [call("orders", number, call_id=i) for i, number in enumerate(order_numbers)]
        * 2,
    ], [
        (0, "N", "found", None, document),
        (1, "000000004", "unreadable", "MISSING_PRODUCT", None),
        *[(i, order_numbers[i], "not_found", None, None) for i in (2, 3, 4)],
    ]


@example(order_addresses)
def the_first_address_of_a_type_gives_all_fields():
    return [
        [
            order(1),
            address(1, entity_id=2),
            address(1, entity_id=1, lastname=None, region=None),
        ],
        [address(1, "billing"), address(1, "Billing"), address(1, None), address(9)],
    ], [
        (1, "shipping", "", "1 Elm St", "Testville", "", "US", "98000"),
        (1, "billing", *HOME_ADDRESS),
    ]


@example(order_line_items)
def quantities_round_away_from_zero():
    return [
        [
            *product(1, "a", name="Tent", price=2, upc="1"),
            *product(2, "b"),
            *product(3, "c"),
        ],
        [
            order(1),
            payment(1),
            order(2),
            item(2, "a"),
            item(1, "a", product_type="configurable"),
        ],
        [
            item(1, sku, qty, item_id=i)
            for i, (sku, qty) in enumerate(zip("abc", (2.5, 0.4, -1.5)))
        ],
    ], [
        (0, 1, "a", 3, "Tent", 2, None, "1"),
        (1, 1, "b", 0, None, 0, None, None),
        (2, 1, "c", -2, None, 0, None, None),
    ]


@example(order_rejects)
def the_first_fault_is_named():
    return [
        [
            *product(1, "a"),
            *map(order, (1, 2, 3)),
            order(4, status=""),
            order(5, state=None),
        ],
        [payment(1, entity_id=1, method=None), *map(payment, (1, 2, 3, 4))],
        [item(1, "x"), item(1, "x"), item(2, "x"), item(2, "x"), item(3, "a ")],
    ], [
        (1, "000000001", "NULL_REQUIRED_FIELD"),
        (2, "000000002", "DUPLICATE_SKU"),
        (3, "000000003", "MISSING_PRODUCT"),
    ]


@example(order_double_submissions)
def exactly_600_seconds_count():
    times = [ago(seconds=1200), ago(seconds=600), NOW + TICK, ago(seconds=-2)]
    return [
        [
            order(i, customer_email=" A@x.test", created_at=ts)
            for i, ts in enumerate(times[:3])
        ],
        order(3, customer_email="a@x.test", created_at=times[3]),
        order(4, customer_email="a@x.test", created_at=NOW, relation_parent_id=1),
        [
            item(0, "a"),
            item(0, "a"),
            *(item(order_id, "a", 2) for order_id in (1, 2, 3, 4)),
        ],
    ], [(1, 0, 600), (3, 2, 1)]


@example(order_edit_chains)
def chains_are_complete_broken_or_endless():
    parents = {1: None, 2: 1, 3: 2, 4: 99, 5: 4, 6: 6, 7: 6}
    return [
        [
            order(order_id, relation_parent_id=parent)
            for order_id, parent in parents.items()
        ]
    ], [
        (2, 1, "000000001", 1, "complete"),
        (3, 1, "000000001", 2, "complete"),
        (4, 4, "000000004", 0, "broken"),
        (5, 4, "000000004", 1, "broken"),
        *[(order_id, None, None, None, "cycle") for order_id in (6, 7)],
    ]


@example(order_number_audit)
def leading_zeros_do_not_matter_and_19_digits_are_too_many():
    order_numbers = ["005", "5", "6", "8", "7-1", None, "9" * 18, "9" * 19]
    return [
        [order(i, increment_id=number) for i, number in enumerate(order_numbers)]
    ], [
        (5, 5, "repeat", 2),
        (7, 7, "gap", 0),
        (9, 10**18 - 2, "gap", 0),
    ]


@example(order_price_drift)
def only_the_sum_is_rounded():
    return [
        [
            *product(1, "a", price=10),
            item(1, "a", base_price=10),
            item(1, "a", None, base_price=1),
        ],
        [item(1, "a", 2, base_price=10.002), item(1, "a", 1, base_price=10.001)],
        [
            item(1, "a", base_price=0, parent_item_id=1),
            item(1, "unknown", base_price=1),
        ],
    ], [("a", 10, 3, 2, 10, 10.002, -0.01)]


@example(order_total_reconciliation)
def a_cent_is_tolerated():
    return [
        [order(1, state="complete"), item(1, "a", base_row_total=10.01)],
        [payment(1, base_amount_paid=amount) for amount in (5, 4.99)],
        order(2, state=None, base_tax_amount=11.0101, base_discount_amount=-1),
        order(3, state="closed", base_shipping_amount=10),
    ], [(2, 10, 10.0101, 0, True, False), (3, 10, 10, 0, False, True)]


@example(shop_broken_references)
def a_row_can_fail_several_checks():
    return [
        [*product(1, "a"), order(1), payment(1), item(1, None, product_type="virtual")],
        [payment(9, entity_id=2), address(None, entity_id=3), item(9, "A", item_id=4)],
        [reservation("a ", -1, reservation_id=5), reservation("a", -1)],
    ], [
        ("sales_order", 1, "sales_order_address"),
        ("sales_order_payment", 2, "sales_order"),
        ("sales_order_address", 3, "sales_order"),
        ("sales_order_item", 4, "sales_order"),
        ("sales_order_item", 4, "catalog_product_entity"),
        ("inventory_reservation", 5, "catalog_product_entity"),
    ]
