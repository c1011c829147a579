"""Ticket job behavior not covered by reference SQL. All files, valid or corrupt, are synthetic."""

import json
import os
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from shelfwright.plans.tickets.documents import pick_ticket_payloads
from shelfwright.plans.tickets.records import pick_ticket_file_rejects
from shelfwright.plans.tickets.register import (
    TicketRegister,
    pick_ticket_register_upsert,
)
from shelfwright.plans.tickets.upload import TicketUploader, pick_ticket_upload
from shelfwright.sources.stored import StoredTable
from tests.support.comparison import collect_as_map
from tests.support.frames import collect_sorted_tuples
from tests.support.rows import (
    TWO_HOURS_AGO,
    NOW,
    call,
    detail_record,
    export_file,
    header_record,
)


def ticket(ticket_number: str, **header_fields) -> str:
    return f"{header_record(ticket_number, **header_fields)}\r\n{detail_record(ticket_number, units=' +2')}\r\n"


def list_file_names(directory: Path) -> set[str]:
    return {path.name for path in directory.iterdir()}


def outbox(output_dir: str) -> list[str]:
    files = Path(output_dir).glob("ticket_outbox/parcels/*/messages/*.txt")
    lines = [line for file in files for line in file.read_text().splitlines()]
    return sorted(json.loads(line)["pickTicketNumber"] for line in lines)


@pytest.fixture
def folder(tmp_path) -> Path:
    path = tmp_path / "export é"
    path.mkdir()
    return path


def test_payloads_include_all_fields(spark, add_rows):
    data_dir = add_rows(
        export_file("PT_WSI_1", ticket("T1", street="1 Élm \\ St") + "PTX,,T2")
    )
    payloads = collect_as_map(
        pick_ticket_payloads(spark, data_dir), "pick_ticket_number", "payload"
    )
    null_fields = {"action": None, "createdAt": None, "updatedAt": None}
    address = {"name": "Ana Test", "street": "1 Élm \\ St", "city": "Testville"}
    address |= {"state": "WA", "country": "US", "zip": "98000"}
    line_item = {
        "pickTicketNumber": None,
        "lineNumber": 1,
        "sku": "100",
        "units": 2,
        "unitsToShip": 0,
    }
    assert json.loads(payloads["T1"]) == null_fields | {
        "pickTicketNumber": "T1",
        "orderNumber": "000000001",
        "store": 1,
        "customer": address,
        "recipient": address,
        "shippingMethod": "GND",
        "lineItems": [null_fields | line_item],
        "orderDate": "2024-06-03T00:00:00",
        "channel": 1,
    }
    null_header = dict.fromkeys(
        "orderNumber customer recipient shippingMethod orderDate".split()
    )
    minimal_payload = {
        "pickTicketNumber": "T2",
        "store": 0,
        "lineItems": [],
        "channel": 1,
    }
    assert json.loads(payloads["T2"]) == null_fields | null_header | minimal_payload


def test_quarantine_stores_file_with_its_first_error(spark, add_rows, output_dir):
    content = ticket("T1") + ticket("T2", date="02/30/2024") + "PTD,cut off"
    data_dir = add_rows(
        export_file("PT_WSI_1", content), export_file("PT_WSI_2", " \n")
    )
    pick_ticket_file_rejects(spark, data_dir, output_dir)
    assert collect_sorted_tuples(
        StoredTable(spark, f"{output_dir}/rejected_files").read()
    ) == [
        ("PT_WSI_1", "BAD_DATE", 3, content),
        ("PT_WSI_2", "EMPTY_FILE", None, " \n"),
    ]


def test_interrupted_upload_submits_and_archives_each_file_exactly_once(
    spark, add_rows, folder, output_dir, stopper
):
    valid_files = {
        "PT_WSI_1.csv": ticket("T1") + ticket("T2"),
        "_PT_WSI é%20.gz": ticket("T1"),
    }
    other_files = {
        "PT_WSI_cut": "PTH,I,T3",
        "PT_WSI_empty": "",
        "PT_NO_UPDATE_1": "",
        "notes": "x",
    }
    for name, content in (valid_files | other_files).items():
        (folder / name).write_bytes(content.encode())
    (folder / "PT_WSI_folder").mkdir()
    make_response = partial(call, "picktickets", file_name="PT_WSI_1.csv")
    data_dir = add_rows(
        make_response("T1", TWO_HOURS_AGO, status_code=500, reason="Busy"),
        make_response("T1", NOW, status_code=201, reason="Created"),
        make_response("T2", NOW, status_code=409, reason="Conflict"),
    )
    uploader = TicketUploader(spark, output_dir)
    run_upload = partial(pick_ticket_upload, spark, data_dir, str(folder), output_dir)
    assert stopper.stops(run_upload, after_writing=uploader.submitted.path)
    assert list_file_names(folder) >= set(valid_files)

    assert collect_sorted_tuples(
        run_upload(), "file_name", "pick_ticket_number", "units", "outcome", "reason"
    ) == [
        ("PT_WSI_1.csv", "T1", 2, "created", None),
        ("PT_WSI_1.csv", "T2", 2, "failed", "Conflict"),
        ("_PT_WSI é%20.gz", "T1", 2, "pending", None),
    ]
    assert outbox(output_dir) == ["T1", "T1", "T2"]
    assert list_file_names(folder / "PT_archive") == set(valid_files)
    assert list_file_names(folder) == {*other_files, "PT_WSI_folder", "PT_archive"}
    assert collect_sorted_tuples(uploader.markers.read()) == [("PT_NO_UPDATE_1",)]
    assert collect_as_map(uploader.quarantine.read(), "file_name", "reason") == {
        "PT_WSI_cut": "SHORT_RECORD",
        "PT_WSI_empty": "EMPTY_FILE",
    }


def test_next_upload_processes_completed_file_without_overwriting_archive(
    spark, empty_dir, folder, output_dir
):
    (folder / "PT_WSI_1").write_text(ticket("T1"))
    (folder / "PT_WSI_2").write_text(ticket("T2")[:20])
    pick_ticket_upload(spark, empty_dir, str(folder), output_dir)
    (folder / "PT_WSI_1").write_text(ticket("T3"))
    (folder / "PT_WSI_2").write_text(ticket("T2"))
    assert pick_ticket_upload(spark, empty_dir, str(folder), output_dir).count() == 3
    assert outbox(output_dir) == ["T1", "T2", "T3"]
    assert list_file_names(folder / "PT_archive") == {
        "PT_WSI_1",
        "PT_WSI_1.1",
        "PT_WSI_2",
    }
    assert TicketUploader(spark, output_dir).quarantine.read().isEmpty()


def test_upload_skips_quarantined_file_with_unchanged_metadata(
    spark, empty_dir, folder, output_dir
):
    file = folder / "PT_WSI_1"
    for date in ("13/13/2024", "06/03/2024"):
        file.write_text(ticket("T1", date=date))
        os.utime(file, (1_700_000_000, 1_700_000_000))
        assert pick_ticket_upload(spark, empty_dir, str(folder), output_dir).isEmpty()
    assert collect_sorted_tuples(
        TicketUploader(spark, output_dir).quarantine.read(), "reason"
    ) == [("BAD_DATE",)]


def test_late_arriving_file_is_counted_once_without_overwriting_newer_records(
    spark, add_rows, output_dir, stopper
):
    data_dir = add_rows(export_file("PT_WSI_new", ticket("T1", number="new"), NOW))
    run_upsert = partial(
        pick_ticket_register_upsert, spark, data_dir, output_dir, batches=1
    )
    run_upsert()
    nine_days_ago = NOW - timedelta(days=9)
    add_rows(
        export_file(
            "PT_WSI_old",
            ticket("T1", number="old") + ticket("T2", number="2"),
            nine_days_ago,
        ),
        export_file("PT_WSI_bad", "PTH,I,T1", NOW),
    )
    register = TicketRegister(spark, output_dir)
    assert stopper.stops(run_upsert, after_writing=register.current.path)
    assert collect_sorted_tuples(
        run_upsert(), "pick_ticket_number", "order_number", "versions", "first_seen_at"
    ) == [
        ("T1", "new", 2, nine_days_ago),
        ("T2", "2", 1, nine_days_ago),
    ]
    assert collect_sorted_tuples(register.quarantine.read(), "file_name") == [
        ("PT_WSI_bad",)
    ]
