"""Tests for reconciling pick tickets with edge-case orders. All ticket files are synthetic."""

from shelfwright.plans.tickets.audits import pick_ticket_order_reconciliation
from tests.support.frames import collect_sorted_tuples
from tests.support.rows import (
    NOW,
    detail_record,
    export_file,
    header_record,
    item,
    order,
)


def ticket(ticket_number: str, number: str, *skus: str) -> str:
    return "\n".join(
        [
            header_record(ticket_number, number),
            *[detail_record(ticket_number, sku) for sku in skus],
        ]
    )


def test_null_join_keys_do_not_match_and_null_quantities_count_as_zero(spark, add_rows):
    tickets = [
        ticket("T1", "one", "a", "b"),
        ticket("T2", "none", "a"),
        ticket("T3", "three", "a"),
    ]
    data_dir = add_rows(
        export_file("PT_WSI_1", "\n".join(tickets)),
        export_file("PT_WSI_2", detail_record("T3", "a"), NOW),
        [
            order(1, increment_id="one"),
            order(2, increment_id=None),
            order(3, increment_id="three"),
        ],
        [
            item(1, "a"),
            item(1, "b", None),
            item(1, None),
            item(None, "a"),
            item(2, "a"),
        ],
    )
    assert collect_sorted_tuples(pick_ticket_order_reconciliation(spark, data_dir)) == [
        ("none", "a", 0, 1, "UNKNOWN_ORDER"),
        ("one", "b", 0, 1, "EXCESS"),
    ]


def test_sums_duplicate_items_but_deduplicates_orders_and_files(spark, add_rows):
    tickets = [
        ticket("T1", "one", "a", "a"),
        ticket("T2", "one", "a"),
        ticket("T3", "alias"),
    ]
    data_dir = add_rows(
        [
            export_file("PT_WSI_1", "\n".join(tickets)),
            order(1, increment_id="one"),
            item(1, "a"),
        ]
        * 2,
        [order(1, increment_id="alias"), order(2, increment_id="one"), item(2, "b")],
    )
    assert collect_sorted_tuples(pick_ticket_order_reconciliation(spark, data_dir)) == [
        ("alias", "a", 2, 0, "SHORT"),
        ("one", "a", 2, 3, "EXCESS"),
    ]


def test_reports_tickets_when_no_orders_match(spark, add_rows):
    data_dir = add_rows(
        export_file("PT_WSI_1", ticket("T1", "", "")), order(1), item(1, "a")
    )
    discrepancies_df = pick_ticket_order_reconciliation(spark, data_dir)
    assert collect_sorted_tuples(discrepancies_df) == [("", "", 0, 1, "UNKNOWN_ORDER")]
