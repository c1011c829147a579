import json
from datetime import datetime, timedelta
from functools import partial

from shelfwright.plans.orders.documents import order_documents, order_line_items
from shelfwright.plans.orders.incremental import DocumentStore, order_documents_upsert
from shelfwright.sources.stored import VersionedOutput, StoredTable
from tests.support.comparison import assert_matches_reference_sql, collect_as_map
from tests.support.frames import collect_sorted_tuples
from tests.support.rows import (
    TWO_HOURS_AGO,
    NOW,
    address,
    item,
    order,
    payment,
    product,
    write_tables,
)


def test_export_writes_documents_and_quarantines_invalid_orders(
    spark, add_rows, output_dir
):
    data_dir = add_rows(
        product(1, "tent", name="Tent", price=19.995),
        [order(order_id) for order_id in range(1, 7)],
        [payment(order_id) for order_id in range(1, 6)],
        [item(1, "tent", 2.5), address(1, "shipping", firstname=None)],
        item(2, "tent", product_type="configurable"),
        [item(3, "tent"), item(3, "tent"), item(3, "gone")],
        item(4, "gone"),
        [item(5, "tent", None), item(5, "tent")],
    )
    for _ in range(2):
        order_documents(spark, data_dir, output_dir)

    lines_df = spark.read.text(
        VersionedOutput(spark, f"{output_dir}/documents_json").current_path()
    )
    exported = [json.loads(row.value) for row in lines_df.collect()]
    first, second = sorted(exported, key=lambda document: document["id"])
    tent = {
        "name": "Tent",
        "sku": "tent",
        "price": 20,
        "description": None,
        "upc": None,
    }
    assert first["line_items"] == [tent | {"quantity": 3}]
    assert (first["customer"], first["recipient"]["name"]) == (None, "")
    assert second["line_items"] is None
    quarantine = StoredTable(spark, f"{output_dir}/rejected_orders")
    assert collect_as_map(quarantine.read(), "order_id", "reason") == {
        3: "DUPLICATE_SKU",
        4: "MISSING_PRODUCT",
        5: "NULL_REQUIRED_FIELD",
    }


def test_line_items_exclude_unpaid_and_invalid_orders(spark, add_rows):
    required_fields = ["increment_id", "state", "status", "shipping_description"]
    required_fields += ["base_grand_total", "base_shipping_amount"]
    data_dir = add_rows(
        product(1, "tent", name="Tent")
        + product(2, "tent", name="Other")
        + product(3, None),
        [order(order_id) for order_id in range(1, 8)],
        [
            order(order_id, **{field: None})
            for order_id, field in enumerate(required_fields, start=8)
        ],
        [
            payment(2, method=None),
            *[payment(order_id) for order_id in range(1, 15) if order_id != 3],
        ],
        [item(order_id, "tent") for order_id in (*range(1, 15), None)],
        [item(4, None), item(5, "gone"), item(6, "tent")],
        [
            *product(4, "rope"),
            item(7, "rope", None),
            item(1, "gone", product_type="bundle"),
        ],
    )
    assert collect_sorted_tuples(
        order_line_items(spark, data_dir), "order_id", "name"
    ) == [(1, "Tent")]


def test_line_items_deduplicate_orders_and_reject_orders_with_duplicate_items(
    spark, add_rows
):
    data_dir = add_rows(
        product(1, "tent") * 2,
        [order(1), order(1), order(2), order(2, status=None), order(3)],
        [payment(order_id) for order_id in (1, 2, 3)] * 2,
        [item(1, "tent", 2.5), item(2, "tent", -0.5), *[item(3, "tent")] * 2],
    )
    assert collect_sorted_tuples(
        order_line_items(spark, data_dir), "order_id", "quantity"
    ) == [(1, 3), (2, -1)]


def test_upsert_applies_order_changes_after_interrupted_run(
    spark, tmp_path, output_dir, stopper
):
    nine_days_ago = NOW - timedelta(days=9)
    payments = [payment(order_id) for order_id in range(1, 7)]
    initial_dir = write_tables(
        tmp_path / "before",
        payments,
        [order(order_id, created_at=nine_days_ago) for order_id in (1, 2, 3)],
        order(4, created_at=TWO_HOURS_AGO, status=None),
        order(6, created_at=nine_days_ago, updated_at=datetime(9000, 1, 1)),
    )
    updated_dir = write_tables(
        tmp_path / "after",
        payments,
        order(1, created_at=nine_days_ago),
        order(2, created_at=nine_days_ago, updated_at=NOW, state="complete"),
        order(3, created_at=nine_days_ago, updated_at=NOW, status=None),
        order(4, created_at=TWO_HOURS_AGO, updated_at=NOW),
        order(5, created_at=TWO_HOURS_AGO),
        order(6, created_at=nine_days_ago, updated_at=datetime(9000, 1, 1)),
    )
    store = DocumentStore(spark, output_dir)
    order_documents_upsert(spark, initial_dir, output_dir)
    assert store.loaded_until() == TWO_HOURS_AGO

    run_upsert = partial(order_documents_upsert, spark, updated_dir, output_dir)
    assert stopper.stops(run_upsert, after_writing=store.documents.path)
    merged_df = run_upsert()
    assert_matches_reference_sql(
        merged_df.drop("merge_action"), "order_documents", updated_dir
    )
    assert collect_as_map(merged_df, "id", "merge_action")[2] == "updated"
    assert collect_as_map(store.rejects.read(), "order_id", "reason") == {
        3: "NULL_REQUIRED_FIELD"
    }
    assert store.loaded_until() == NOW


def test_upsert_loads_backdated_order_and_late_arriving_first_payment(
    spark, add_rows, output_dir
):
    before_watermark = TWO_HOURS_AGO - timedelta(seconds=1)
    data_dir = add_rows(order(1), payment(1), order(2, created_at=before_watermark))
    order_documents_upsert(spark, data_dir, output_dir)
    add_rows(payment(2), order(3, created_at=before_watermark), payment(3))
    merged_df = order_documents_upsert(spark, data_dir, output_dir)
    assert collect_as_map(merged_df, "id", "merge_action") == dict.fromkeys(
        [1, 2, 3], "inserted"
    )
    assert_matches_reference_sql(
        merged_df.drop("merge_action"), "order_documents", data_dir
    )
    assert DocumentStore(spark, output_dir).loaded_until() == TWO_HOURS_AGO
