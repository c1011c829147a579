from datetime import datetime

from shelfwright.sources.stored import StoredTable
from shelfwright.streaming.fulfillment import order_fulfillment_timeline
from tests.support.comparison import collect_as_map, collect_rows
from tests.support.rows import call, export_file, header_record, order, reservation


def day(day_of_month: int) -> datetime:
    return datetime(2024, 6, day_of_month)


def make_ticket_response(
    ticket_number: str, file_name: str, on: int, status_code: int = 200
):
    return call(
        "picktickets",
        ticket_number,
        day(on),
        file_name=file_name,
        status_code=status_code,
    )


def records(result) -> list[tuple]:
    """Collect rows as sorted tuples, replacing each timestamp with its day of the month."""
    return sorted(
        tuple(
            value.day if isinstance(value, datetime) else value
            for value in row.values()
        )
        for row in collect_rows(result)
    )


def test_timeline_handles_out_of_order_and_duplicate_events(
    spark, add_rows, output_dir
):
    def load_batch(*rows) -> list[tuple]:
        return records(order_fulfillment_timeline(spark, add_rows(*rows), output_dir))

    first_batch = [
        order(1, increment_id="A", created_at=day(1)),
        order(3, increment_id=None, created_at=day(1), state="canceled"),
        reservation("x", -1, "A", created_at=day(3)),
        reservation("x", 1, "B", "shipment_created", created_at=day(9)),
        make_ticket_response("T1", "PT_WSI_1", on=6),
        make_ticket_response("T2", "PT_WSI_1", on=6, status_code=300),
        make_ticket_response("T2", "PT_WSI_other", on=6),
        export_file("PT_WSI_bad", "PTH,I"),
    ]
    unnumbered_row = (3, None, 1, None, None, None, None, None, 0, 0, False)
    assert load_batch(first_batch) == [
        (1, "A", 1, 3, None, None, None, None, 0, 0, False),
        unnumbered_row,
    ]

    shipped_row = (2, "B", 2, None, None, None, 9, None, 0, 0, False)
    assert load_batch(
        export_file(
            "PT_WSI_1",
            f"{header_record('T1', 'A')}\n{header_record('T2', 'A')}",
            day(4),
        ),
        export_file("PT_WSI_2", header_record("T2", "A"), day(5)),
        reservation("x", -1, "A", created_at=day(2)),
        reservation("x", 2, "A", "order_canceled", created_at=day(8)),
        order(
            1, increment_id="A", created_at=day(1), updated_at=day(8), state="canceled"
        ),
        order(2, increment_id="B", created_at=day(2)),
    ) == [(1, "A", 1, 2, 4, None, None, 8, 2, 1, True), shipped_row, unnumbered_row]

    assert load_batch(
        first_batch,
        make_ticket_response("T2", "PT_WSI_2", on=7),
        make_ticket_response("T1", "PT_WSI_1", on=9),
    ) == [
        (1, "A", 1, 2, 4, 7, None, 8, 2, 2, True),
        shipped_row,
        unnumbered_row,
    ]
    quarantined_df = StoredTable(spark, f"{output_dir}/timeline_rejected_files").read()
    assert collect_as_map(quarantined_df, "file_name", "reason") == {
        "PT_WSI_bad": "SHORT_RECORD"
    }
