import base64
import json
from datetime import timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path

from shelfwright.plans.cache.entries import CACHE_TTL, CacheTable
from shelfwright.plans.cache.history import product_version_history
from shelfwright.plans.cache.lookup import product_lookup
from shelfwright.plans.cache.messages import cache_message_rejects, decode
from shelfwright.plans.cache.refresh import (
    cache_catalog_sync,
    cache_warmup_messages,
    recent_products_to_cache,
)
from shelfwright.sources.schemas import DELIVERIES
from shelfwright.sources.stored import StoredTable
from shelfwright.streaming.cache import cache_apply_stream, cache_refresh_cycle
from tests.support.awkward import EdgeCaseDataGenerator
from tests.support.comparison import assert_matches_reference_sql, collect_as_map
from tests.support.frames import create_df, collect_sorted_tuples
from tests.support.rows import (
    TWO_HOURS_AGO,
    NOW,
    call,
    delivery,
    encoded,
    item,
    message,
    product,
)

# Synthetic payloads, most deliberately malformed, mapped to their reject reason (None if valid).
PAYLOADS = {
    ' {"Sku": "", "Extra": {"Sku": 1}} \n': None,
    '{"S\\u006bu": "a", "Price": 1e2, "Name": null}': None,
    '{"Sku": "a", "Price": 999999999999999999.994}': None,
    '{"Sku": "a", "Price": 999999999999999999.995}': "BAD_FIELD",
    '{"Sku": "a", "Price": 1e400}': "BAD_FIELD",
    '{"Sku": "a", "Price": true}': "BAD_FIELD",
    '{"Sku": "a", "Description": ["x"]}': "BAD_FIELD",
    '{"SKU": "a", "Price": "x"}': "MISSING_SKU",
    "{}": "MISSING_SKU",
    '{"Sku": "a",}': "BAD_JSON",
    '{"Sku": "a", "Price": NaN}': "BAD_JSON",
    '{"Sku": "a", "Price": 01}': "BAD_JSON",
    '{"Sku": "a", "Extra": "raw\nline feed"}': "BAD_JSON",
    '{"Sku": "a"}{"Sku": "b"}': "BAD_JSON",
    '{"Sku": "a"},{"Sku": "b"}': "BAD_JSON",
    '{"Sku": "a"}]}': "BAD_JSON",
    '""': "BAD_JSON",
    '{"Sku": "a"},{"_seal": "seal"}]}': "BAD_JSON",
    '{"Sku": "a", 1: 2}': "BAD_JSON",
    '{"Sku": "a", "Name": {"k": 1, "k": 2}}': "BAD_FIELD",
    '{"Sku": {"k": 1, "k": 2}}': "MISSING_SKU",
}


def unpack(body: str) -> dict:
    return json.loads(base64.b64decode(body, validate=True), parse_float=Decimal)


def read_queued_messages(output_dir: str) -> list[dict]:
    files = Path(output_dir).glob("queue/parcels/*/messages/*.txt")
    return [unpack(line) for file in files for line in file.read_text().splitlines()]


def test_decode_accepts_only_single_strict_json_object_with_valid_types(spark):
    bodies_df = create_df(
        spark, [(payload, encoded(payload)) for payload in PAYLOADS], "text body"
    )
    assert collect_as_map(decode(bodies_df), "text", "reason") == PAYLOADS


def test_decode_accepts_very_large_messages(spark):
    fields_by_sku = {
        "long text": f'"Description": "{"x" * 21_000_000}"',
        "many escapes": '"Description": "%s"' % (r"\n" * 200_000),
        "deep": f'"Other": {"[" * 50_000}{"]" * 50_000}',
        "long price": f'"Price": 1.004{"9" * 1_200}',
        "long name": f'"{"n" * 60_000}": 1',
    }
    bodies = [
        (encoded(f'{{"Sku": "{sku}", {field}}}'),)
        for sku, field in fields_by_sku.items()
    ]
    decoded_df = decode(create_df(spark, bodies, "body"))
    assert collect_sorted_tuples(
        decoded_df.selectExpr("sku", "reason", "price", "length(description)")
    ) == [
        ("deep", None, 0, None),
        ("long name", None, 0, None),
        ("long price", None, 1, None),
        ("long text", None, 0, 21_000_000),
        ("many escapes", None, 0, 200_000),
    ]


def test_rejected_deliveries_are_quarantined_with_their_bodies(
    spark, add_rows, output_dir
):
    bodies = ["", "not base64", encoded("null"), message(Sku="a")]
    data_dir = add_rows(
        [delivery(body, message_id=n) for n, body in enumerate(bodies)] * 2
    )
    expected_rejects = [
        (0, TWO_HOURS_AGO, "EMPTY_BODY"),
        (1, TWO_HOURS_AGO, "BAD_BASE64"),
        (2, TWO_HOURS_AGO, "BAD_JSON"),
    ]
    assert (
        collect_sorted_tuples(cache_message_rejects(spark, data_dir, output_dir))
        == expected_rejects
    )
    quarantine_df = StoredTable(spark, f"{output_dir}/invalid_deliveries").read()
    assert collect_sorted_tuples(quarantine_df) == [
        (*row, body) for row, body in zip(expected_rejects, bodies)
    ]


def test_cache_jobs_share_state_through_output_dir_across_runs(
    spark, add_rows, output_dir, tmp_path
):
    in_30_minutes = NOW + timedelta(minutes=30)
    in_2_hours = NOW + timedelta(hours=2)
    data_dir = add_rows(
        [
            *product(1, "kept", name="Old"),
            *product(2, "sold", name="Listed"),
            *product(3, "new"),
        ],
        [item(1, "sold"), item(2, "new")],
        delivery(message(Sku="deleted"), NOW),
        delivery(message(Sku="kept", Name="Old"), TWO_HOURS_AGO),
        [
            delivery(message(Sku=sku, Name="Later"), in_2_hours)
            for sku in ("kept", "sold")
        ],
    )
    cache_apply_stream(spark, data_dir, output_dir)
    changes_df = cache_catalog_sync(spark, data_dir, output_dir, NOW)
    assert collect_sorted_tuples(changes_df, "sku", "action") == [("deleted", "evict")]
    refresh_df = cache_refresh_cycle(spark, data_dir, output_dir, in_30_minutes)
    assert collect_sorted_tuples(
        refresh_df, "sku", "name", "expires_at", "refreshed"
    ) == [
        ("kept", "Old", TWO_HOURS_AGO + CACHE_TTL, False),
        ("new", None, in_30_minutes + CACHE_TTL, True),
        ("sold", "Listed", in_30_minutes + CACHE_TTL, True),
    ]
    assert cache_catalog_sync(spark, data_dir, output_dir, in_30_minutes).isEmpty()
    cached_at_by_sku = collect_as_map(
        CacheTable(spark, output_dir).entries(), "sku", "cached_at"
    )
    assert cached_at_by_sku == {
        "kept": in_2_hours,
        "new": in_30_minutes,
        "sold": in_2_hours,
    }
    assert recent_products_to_cache(
        spark, data_dir, as_of=in_2_hours, cache_dir=output_dir
    ).isEmpty()

    def get_lookup_sources(*skus: str, **cache_options) -> list[str]:
        rows = [(2**40 + index, sku, in_30_minutes) for index, sku in enumerate(skus)]
        path = str(tmp_path / "-".join(skus))
        create_df(spark, rows, "call_id sku called_at").write.parquet(path)
        responses_df = product_lookup(
            spark, data_dir, output_dir, path, **cache_options
        )
        return [
            source
            for _, source in collect_sorted_tuples(responses_df, "call_id", "source")
        ]

    assert get_lookup_sources("deleted", "new", cache_dir=output_dir) == [
        "missing",
        "cache",
    ]
    assert get_lookup_sources("new") + get_lookup_sources("sold") == [
        "database",
        "database",
    ]
    assert sorted(payload["Sku"] for payload in read_queued_messages(output_dir)) == [
        "new",
        "new",
        "sold",
        "sold",
    ]


def test_warmup_messages_round_trip_all_fields(spark, add_rows, output_dir):
    description = 'Zelt "für" 2 😀\n\\ </b> \x00' * 2_000
    data_dir = add_rows(
        product(1, " a", price="12345678901234.565", short_description=description)
    )
    (row,) = cache_warmup_messages(spark, data_dir, output_dir).collect()
    assert list(unpack(row.message).items()) == [
        ("Name", None),
        ("Sku", " a"),
        ("Price", Decimal("12345678901234.57")),
        ("Description", description),
        ("Upc", None),
    ]
    assert read_queued_messages(output_dir) == [unpack(row.message)]


def test_lookup_enqueues_each_database_response_once(spark, add_rows, output_dir):
    expiry = TWO_HOURS_AGO + CACHE_TTL
    data_dir = add_rows(
        product(1, "a", name="Listed", upc="1"),
        delivery(message(Sku="a", Name="Cached"), TWO_HOURS_AGO),
        call("products", "a", expiry - timedelta(microseconds=1), call_id=1),
        [call("products", "a", expiry, call_id=call_id) for call_id in (2, 3, 3)],
        call("products", "b", expiry, call_id=4),
    )
    for _ in range(2):
        responses_df = product_lookup(spark, data_dir, output_dir)
    assert collect_sorted_tuples(responses_df, "call_id", "source", "name", "upc") == [
        (1, "cache", "Cached", None),
        (2, "database", "Listed", "1"),
        (3, "database", "Listed", "1"),
        (4, "missing", None, None),
    ]
    assert [payload["Name"] for payload in read_queued_messages(output_dir)] == [
        "Listed",
        "Listed",
    ]


def test_lookup_accepts_custom_requests_table_without_call_ids(
    spark, add_rows, tmp_path
):
    requests_df = create_df(spark, [("a", NOW), ("b", NOW)], "sku called_at")
    requests_df.write.parquet(str(tmp_path / "requests"))
    data_dir = add_rows(product(1, "a"))
    responses_df = product_lookup(
        spark, data_dir, requests_path=str(tmp_path / "requests")
    )
    assert collect_sorted_tuples(responses_df, "sku", "source") == [
        ("a", "database"),
        ("b", "missing"),
    ]
    assert None not in collect_as_map(responses_df, "call_id", "sku")


def test_refresh_enqueues_found_products_once_and_logs_uncached_count(
    spark, add_rows, output_dir, caplog
):
    data_dir = add_rows(
        [*product(1, "cached"), *product(2, "new"), *product(3, "old")],
        [
            item(1, "cached"),
            item(2, "new"),
            item(3, "new"),
            item(4, "unknown"),
            item(5, "old"),
        ],
        delivery(message(Sku="cached")),
    )
    caplog.set_level("INFO", "shelfwright")
    for _ in range(2):
        uncached_df = recent_products_to_cache(
            spark, data_dir, output_dir, item_count=4
        )
    assert collect_as_map(uncached_df, "sku", "found") == {
        "new": True,
        "unknown": False,
    }
    assert [payload["Sku"] for payload in read_queued_messages(output_dir)] == ["new"]
    assert "2 skus not cached" in caplog.text


def test_catalog_sync_is_idempotent(spark, add_rows, output_dir):
    data_dir = add_rows(
        [*product(1, "same", price=1), *product(2, "dearer", price=2)],
        [delivery(message(Sku=sku, Price=1)) for sku in ("same", "dearer", "deleted")],
    )
    changes_df = cache_catalog_sync(spark, data_dir, output_dir)
    assert collect_as_map(changes_df, "sku", "action") == {
        "dearer": "replace",
        "deleted": "evict",
    }
    assert cache_catalog_sync(spark, data_dir, output_dir).isEmpty()
    assert collect_as_map(
        CacheTable(spark, output_dir).live(NOW), "sku", "expires_at"
    ) == {
        "same": TWO_HOURS_AGO + CACHE_TTL,
        "dearer": NOW + CACHE_TTL,
    }


def test_version_history_handles_late_duplicate_and_interrupted_batches(
    spark, add_rows, output_dir, stopper
):
    deliveries = [
        row for row in EdgeCaseDataGenerator(seed=2).rows() if row.table is DELIVERIES
    ]
    data_dir = add_rows(deliveries[::2])
    load_history = partial(product_version_history, spark, data_dir, output_dir)
    load_history(batches=2)
    add_rows(deliveries[1::2])
    assert stopper.stops(load_history, after_writing=f"{output_dir}/product_versions")
    assert_matches_reference_sql(load_history(), "product_version_history", data_dir)
