from datetime import datetime, timedelta
from functools import partial

from shelfwright.plans.cache.entries import CacheTable
from shelfwright.plans.cache.service import product_cache_service
from shelfwright.sources.stored import StoredTable
from tests.support.comparison import assert_matches_reference_sql, collect_rows
from tests.support.frames import create_df, collect_sorted_tuples
from tests.support.rows import NOW, call, delivery, item, message, product

MISSING = ("missing", None, None, None)


def hour(offset: float) -> datetime:
    return datetime(2024, 6, 1) + timedelta(hours=offset)


def request(call_id: int, sku: str | None, hour_offset: float):
    return call("products", sku, hour(hour_offset), call_id=call_id)


def answers(result_df) -> dict[int, tuple]:
    rows = collect_rows(
        result_df.select("call_id", "source", "name", "expires_at", "written_by")
    )
    responses_by_call_id = {row.pop("call_id"): tuple(row.values()) for row in rows}
    assert len(responses_by_call_id) == len(rows)
    return responses_by_call_id


def test_cache_writes_are_visible_to_subsequent_events(spark, add_rows, output_dir):
    data_dir = add_rows(
        product(1, "a", name="Listed"),
        product(2, "sold", name="Sold"),
        [request(2, "a", 0), request(1, "a", 0), request(1, "a", 0)],
        delivery(message(Sku="a", Name="Second"), hour(10), message_id=2),
        delivery(message(Sku="a", Name="First"), hour(10), message_id=1),
        [request(3, "a", 10), request(4, "a", 45.99), request(5, "a", 46)],
        [item(1, "sold", created_at=hour(0.75)), item(2, "sold", created_at=hour(40))],
        [request(6, "sold", 1), request(7, "sold", 38), request(8, "sold", 73)],
        delivery(message(Sku="gone", Name="Gone"), hour(0)),
        [request(9, "gone", 1), request(10, "gone", 36), request(11, None, 1)],
        delivery("not base64", hour(1), message_id=3),
    )
    assert answers(product_cache_service(spark, data_dir, output_dir)) == {
        1: ("database", "Listed", hour(36), "request"),
        2: ("cache", "Listed", hour(36), "request"),
        3: ("cache", "Second", hour(46), "delivery"),
        4: ("cache", "Second", hour(46), "delivery"),
        5: ("database", "Listed", hour(82), "request"),
        6: ("cache", "Sold", hour(37), "refresh"),
        7: ("cache", "Sold", hour(73), "refresh"),
        8: ("database", "Sold", hour(109), "request"),
        9: ("cache", "Gone", hour(36), "delivery"),
        10: MISSING,
        11: MISSING,
    }
    quarantine_df = StoredTable(
        spark, f"{output_dir}/service_invalid_deliveries"
    ).read()
    assert collect_sorted_tuples(quarantine_df, "message_id", "reason", "body") == [
        (3, "BAD_BASE64", "not base64")
    ]


def test_incremental_run_picks_up_cache_changes_and_late_requests(
    spark, add_rows, output_dir
):
    data_dir = add_rows(
        product(1, "evicted", name="Listed"),
        product(2, "late", name="Late"),
        [
            delivery(message(Sku=sku, Name="Old"), hour(0))
            for sku in ("evicted", "changed")
        ],
        [request(1, "evicted", 1), request(2, "evicted", 3), request(3, "changed", 3)],
    )
    first_run_responses = {1: ("cache", "Old", hour(36), "delivery")}
    assert (
        answers(product_cache_service(spark, data_dir, output_dir, hour(1)))
        == first_run_responses
    )
    changes = [("evicted", None), ("changed", '{"Sku": "changed", "Name": "New"}')]
    CacheTable(spark, output_dir).correct(
        create_df(spark, changes, "sku payload"), hour(2)
    )
    add_rows(request(4, "late", 0.5))
    assert answers(
        product_cache_service(spark, data_dir, output_dir)
    ) == first_run_responses | {
        2: ("database", "Listed", hour(39), "request"),
        3: ("cache", "New", hour(38), "refresh"),
        4: ("database", "Late", hour(37), "request"),
    }


def test_incremental_and_interrupted_runs_match_reference_sql(
    spark, sample_dir, output_dir, stopper
):
    run_service = partial(product_cache_service, spark, sample_dir, output_dir)
    for days_ago, table in ((8, "service_journal"), (3, "cache")):
        run_until_cutoff = partial(run_service, NOW - timedelta(days=days_ago))
        assert stopper.stops(run_until_cutoff, after_writing=f"{output_dir}/{table}")
    run_service(NOW - timedelta(days=2))
    assert_matches_reference_sql(run_service(), "product_cache_service", sample_dir)
