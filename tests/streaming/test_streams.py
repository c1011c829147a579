"""Tests for late-arriving data, side outputs and execution of the streaming jobs."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from shutil import copytree, ignore_patterns

import pytest

from shelfwright.plans.cache.entries import CACHE_TTL
from shelfwright.plans.cache.refresh import recent_products_to_cache
from shelfwright.runtime.scratch import checkpoint, get_checkpoint_dir
from shelfwright.sources.schemas import API_CALLS
from shelfwright.sources.shop import Shop
from shelfwright.sources.stored import StoredTable
from shelfwright.streaming.cache import (
    CacheConsumer,
    cache_apply_stream,
    cache_refresh_cycle,
)
from shelfwright.streaming.deliveries import queue_delivery_stream
from shelfwright.streaming.lookups import (
    lookup_session_stream,
    product_read_through_stream,
)
from shelfwright.streaming.memory import DeduplicationStore
from shelfwright.streaming.reservations import (
    order_reservation_join_stream,
    oversold_alert_stream,
)
from shelfwright.streaming.runner import TriggerConfig, consume_stream
from shelfwright.streaming.sales import recent_products_stream
from shelfwright.streaming.tickets import FeedTables, pick_ticket_stream
from tests.support import rows
from tests.support.comparison import collect_as_map
from tests.support.frames import collect_sorted_tuples
from tests.support.rows import (
    NOW,
    call,
    delivery,
    item,
    message,
    order,
    product,
    reservation,
)


def at(**offset):
    return NOW + timedelta(**offset)


def test_late_request_merges_two_sessions(spark, add_rows, output_dir):
    data_dir = add_rows(
        call("orders", "1", at(minutes=m), caller="app") for m in (0, 58)
    )
    assert lookup_session_stream(spark, data_dir, output_dir).count() == 2
    add_rows(call("products", None, at(minutes=29), caller="app"))
    sessions = lookup_session_stream(spark, data_dir, output_dir)
    assert collect_sorted_tuples(sessions) == [("app", NOW, at(minutes=58), 2, 1)]


def test_late_cache_miss_shifts_subsequent_expiry_times(spark, add_rows, output_dir):
    def make_request(hour: int):
        return call("products", "a", at(hours=hour), call_id=hour)

    data_dir = add_rows(product(1, "a"), map(make_request, (0, 10, 50, 80, 90)))
    product_read_through_stream(spark, data_dir, output_dir)
    add_rows(map(make_request, (20, 40)))
    responses = product_read_through_stream(spark, data_dir, output_dir)
    assert collect_sorted_tuples(
        responses.filter("source = 'database'"), "call_id"
    ) == [(0,), (40,), (80,)]
    assert (
        collect_as_map(responses, "call_id", "expires_at")[90]
        == at(hours=80) + CACHE_TTL
    )


def test_late_first_delivery_moves_message_to_another_hourly_window(
    spark, add_rows, output_dir
):
    data_dir = add_rows(
        delivery(None, at(hours=9), message_id=1, enqueued_at=at(hours=5))
    )
    queue_delivery_stream(spark, data_dir, output_dir)
    add_rows(delivery(None, at(seconds=2), message_id=1, enqueued_at=NOW))
    hourly_stats = queue_delivery_stream(spark, data_dir, output_dir)
    assert collect_sorted_tuples(hourly_stats) == [(NOW, 1, 1, 2, 2000, 2000)]


def test_orders_join_reservations_regardless_of_arrival_order(
    spark, add_rows, output_dir
):
    data_dir = add_rows(
        [order(1, created_at=NOW), reservation("a", -1, created_at=at(minutes=1))],
        reservation("a", -4, number="000000002", created_at=at(minutes=20)),
    )
    order_reservation_join_stream(spark, data_dir, output_dir)
    add_rows(
        reservation("a", -2, created_at=at(minutes=10)),
        order(2, created_at=at(minutes=10)),
    )
    assert collect_sorted_tuples(
        order_reservation_join_stream(spark, data_dir, output_dir)
    ) == [
        (1, 2, -3, at(minutes=1)),
        (2, 1, -4, at(minutes=20)),
    ]


@pytest.mark.parametrize(
    "job", [order_reservation_join_stream, product_read_through_stream]
)
def test_batches_clean_up_scratch_data(spark, add_rows, output_dir, job):
    for order_id in range(3):
        data_dir = add_rows(
            order(order_id), reservation("a", -1), call("products", "a")
        )
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    files_before = set(checkpoint_dir.rglob("part-*"))
    assert (
        job(spark, data_dir, output_dir, pace=TriggerConfig(files_per_batch=1)).count()
        == 3
    )
    assert set(checkpoint_dir.rglob("part-*")) <= files_before


def test_dedup_store_bounds_active_commits_and_cleans_up_scratch_data(
    spark, add_rows, output_dir
):
    for call_id in range(30):
        data_dir = add_rows(
            call("orders", "1", call_id=call_id), call("orders", "1", call_id=0)
        )
    dedup_store = DeduplicationStore(
        spark, f"{output_dir}/seen", ["call_id"], "called_at"
    )
    table = StoredTable(spark, f"{output_dir}/seen")
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    files_before = set(checkpoint_dir.rglob("part-*"))
    active_commit_counts = []

    def process_batch(calls, batch_id: str) -> None:
        dedup_store.admit(checkpoint(calls), batch_id)
        active_commit_counts.append(
            len(table.commits()) - len(table.superseded_paths())
        )

    consume_stream(
        Shop(spark, data_dir).stream(API_CALLS, 1), process_batch, output_dir, "calls"
    )
    assert len(active_commit_counts) == 30 and max(active_commit_counts) < 10
    assert set(checkpoint_dir.rglob("part-*")) <= files_before
    assert collect_sorted_tuples(table.read(), "call_id") == [
        (call_id,) for call_id in range(30)
    ]


def test_oversold_alert_clears_when_shortfall_is_resolved(spark, add_rows, output_dir):
    data_dir = add_rows(
        product(1, "a"), rows.stock(1, 2), reservation("a", -3), reservation("b", -1)
    )
    alerts = oversold_alert_stream(spark, data_dir, output_dir)
    assert collect_as_map(alerts, "sku", "shortfall") == {"a": 1, "b": 1}
    add_rows(reservation("a", 1))
    alerts = oversold_alert_stream(spark, data_dir, output_dir)
    assert collect_as_map(alerts, "sku", "shortfall") == {"b": 1}


def test_invalid_delivery_is_quarantined_once_with_its_body(
    spark, add_rows, output_dir
):
    # A synthetic corrupted body, delivered in two batches.
    corrupted = delivery("not base64")
    add_rows(corrupted, delivery(message(Sku="a")))
    cache = cache_apply_stream(
        spark, add_rows(corrupted), output_dir, pace=TriggerConfig(files_per_batch=1)
    )
    quarantine = CacheConsumer(spark, output_dir, CACHE_TTL).quarantine
    assert collect_sorted_tuples(cache, "sku") == [("a",)]
    assert len(quarantine.commits()) == 2
    assert collect_sorted_tuples(quarantine.read(), "body", "reason") == [
        ("not base64", "BAD_BASE64")
    ]


def test_refresh_cycle_consumes_messages_queued_by_interrupted_cycle(
    spark, add_rows, output_dir
):
    data_dir = add_rows(
        product(1, "a", name='Zelt "für"\n2'), item(1, "a"), item(2, "unknown")
    )
    recent_products_to_cache(spark, data_dir, output_dir)
    cache = cache_refresh_cycle(spark, data_dir, output_dir)
    assert collect_sorted_tuples(cache, "name", "expires_at", "refreshed") == [
        ('Zelt "für"\n2', NOW + CACHE_TTL, True)
    ]
    assert spark.read.text(f"{output_dir}/queue/parcels/*/messages").count() == 1


def test_pick_ticket_stream_writes_payloads_rejects_and_actions(
    spark, add_rows, output_dir
):
    contents = {
        "PT_WSI_1": rows.detail_record("T1"),
        "PT_WSI_2": "",
        "PT_NO_UPDATE": "",
        "x": "",
    }
    data_dir = add_rows(
        rows.export_file(name, content) for name, content in contents.items()
    )
    for _ in range(2):
        pick_ticket_stream(spark, data_dir, output_dir)
    tables = FeedTables(spark, output_dir)
    assert collect_sorted_tuples(tables.payloads.read(), "pick_ticket_number") == [
        ("T1",)
    ]
    assert collect_as_map(tables.quarantine.read(), "file_name", "reason") == {
        "PT_WSI_2": "EMPTY_FILE"
    }
    actions = collect_as_map(tables.actions.read(), "file_name", "action")
    assert [actions[name] for name in contents] == [
        "archive",
        "archive",
        "delete",
        "ignore",
    ]


def test_stream_returns_empty_result_when_source_has_no_files(
    spark, tmp_path, output_dir
):
    (tmp_path / "sales_order_item.parquet").mkdir()
    assert recent_products_stream(spark, str(tmp_path), output_dir).isEmpty()


def test_stream_fails_when_output_exists_without_checkpoint(
    spark, add_rows, output_dir, tmp_path
):
    data_dir = add_rows(item(1, "a"))
    recent_products_stream(spark, data_dir, output_dir)
    copytree(output_dir, tmp_path / "copy", ignore=ignore_patterns("checkpoints"))
    with pytest.raises(FileNotFoundError, match="restore it"):
        recent_products_stream(spark, data_dir, str(tmp_path / "copy"))


def test_polling_stream_processes_new_files_until_stopped(spark, add_rows, output_dir):
    output_table = StoredTable(spark, f"{output_dir}/recent_products")
    trigger = TriggerConfig(poll_every=timedelta(milliseconds=200))
    data_dir = add_rows(item(1, "first"))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            recent_products_stream, spark, data_dir, output_dir, pace=trigger
        )

        def wait_for_commits(count: int) -> None:
            deadline = time.monotonic() + 120
            while len(output_table.commits()) < count:
                assert time.monotonic() < deadline and not future.done()
                time.sleep(0.1)

        try:
            wait_for_commits(1)
            add_rows(item(2, "second"))
            wait_for_commits(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_tuples(future.result(), "sku") == [("first",), ("second",)]
