from datetime import date, timedelta
from functools import partial

from shelfwright.plans.orders.terms import ADDRESS_FIELDS
from shelfwright.plans.tickets.reissue import pick_ticket_reissue
from shelfwright.plans.tickets.upload import pick_ticket_upload
from shelfwright.sources.stored import StoredTable
from tests.support.comparison import collect_as_map, collect_rows
from tests.support.rows import (
    NOW,
    address,
    export_file,
    header_record,
    item,
    order,
    payment,
    product,
)

ONE_DAY_AGO = NOW - timedelta(hours=24)


def make_stuck_order(order_id: int, sku: str = "a", **overrides) -> list:
    return [
        order(order_id, created_at=ONE_DAY_AGO, **overrides),
        payment(order_id),
        item(order_id, sku),
    ]


def test_stuck_orders_get_a_ticket_or_are_reported(spark, add_rows, output_dir):
    methods = ["UPS", "GND", "", "", "", "GND", "UPS", "AIR"]
    headers = [
        header_record(f"T{n}", "000000009", method=name)
        for n, name in enumerate(methods)
    ]
    data_dir = add_rows(
        product(1, "a"),
        product(2, "b,c"),
        make_stuck_order(1),
        item(1, "b,c", "2.5"),
        address(1, street='1 "Élm",\r\nRear ', postcode="9,8"),
        make_stuck_order(2, shipping_description="Pigeon"),
        make_stuck_order(3, sku="unlisted"),
        [order(4, created_at=ONE_DAY_AGO), item(4, "a")],
        [
            order(5, created_at=ONE_DAY_AGO + timedelta(seconds=1)),
            payment(5),
            item(5, "a"),
        ],
        make_stuck_order(9),
        export_file("PT_WSI_1", "\n".join(headers)),
    )
    reissued_df = pick_ticket_reissue(spark, data_dir, output_dir)
    assert collect_as_map(reissued_df, "order_id", "shipping_method") == {
        1: "GND",
        2: "",
    }
    recipient = ["Ana Test", "1  Élm    Rear ", "Testville", "WA", "US", "9 8"]
    assert collect_rows(reissued_df.filter("order_id = 1")) == [
        {
            "order_id": 1,
            "pick_ticket_number": "R1",
            "order_number": "000000001",
            "order_date": date(2024, 6, 30),
            "customer": dict.fromkeys(ADDRESS_FIELDS, ""),
            "recipient": dict(zip(ADDRESS_FIELDS, recipient)),
            "shipping_method": "GND",
            "line_items": [
                {"line_number": 1, "sku": "a", "units": 1},
                {"line_number": 2, "sku": "b c", "units": 3},
            ],
        }
    ]
    unticketed_df = StoredTable(spark, f"{output_dir}/unticketed_orders").read()
    assert collect_as_map(unticketed_df, "order_id", "reason") == {
        3: "MISSING_PRODUCT",
        4: "NO_PAYMENT",
    }


def test_tickets_are_delivered_exactly_once_across_interruptions_and_reruns(
    spark, add_rows, output_dir, tmp_path, stopper
):
    landing_dir = tmp_path / "drop"
    data_dir = add_rows(product(1, "a"), make_stuck_order(1), make_stuck_order(2))
    run_reissue = partial(
        pick_ticket_reissue, spark, data_dir, output_dir, str(landing_dir)
    )
    assert stopper.stops(run_reissue, after_writing=f"{output_dir}/reissued_tickets")
    assert not list(landing_dir.glob("*PT_WSI*"))
    run_reissue()
    uploaded_df = pick_ticket_upload(spark, data_dir, str(landing_dir), output_dir)
    assert collect_as_map(uploaded_df, "pick_ticket_number", "units") == {
        "R1": 1,
        "R2": 1,
    }

    add_rows(make_stuck_order(3))
    assert collect_as_map(run_reissue(), "order_id", "pick_ticket_number") == {
        1: "R1",
        2: "R2",
        3: "R3",
    }
    (pending_file,) = landing_dir.glob("*PT_WSI*")
    assert [line.split(",")[2] for line in pending_file.read_text().splitlines()] == [
        "R3",
        "R3",
    ]
