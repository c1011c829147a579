"""Physical plan tests for predicate pushdown, column pruning and shuffle avoidance."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame

from shelfwright.jobs import all_jobs
from shelfwright.operators.spans import MAX_IN_LIST_VALUES
from shelfwright.plans.cache.entries import CACHE_TTL
from shelfwright.plans.cache.lookup import lookup_in_deliveries, get_candidate_writes
from shelfwright.plans.inventory.report import get_products_in_stock
from shelfwright.plans.orders.documents import OrderTables, validate_headers, documents
from shelfwright.plans.tickets.documents import tickets
from shelfwright.runtime.scratch import ScratchTables
from shelfwright.sources.schemas import EXPORT_FILES
from shelfwright.sources.shop import Shop
from shelfwright.sources.stored import StoredTable
from tests.support.frames import create_df
from tests.support.rows import TWO_HOURS_AGO, NOW, export_file, header_record, order


@pytest.fixture
def plan_of(capsys):
    def get_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def shuffles_of(plan_of):
    def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
        exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_of(df))
        assert exchange_inputs, "nothing is shuffled"
        return [set(re.findall(r"(\w+)#\d", columns)) for columns in exchange_inputs]

    return get_shuffled_columns


@pytest.fixture(scope="module")
def without_broadcasts(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize(
    ("job", "pushed_down", "not_read"),
    [
        ("product_view", "In(attribute_id", "value_int"),
        ("product_view", "EqualTo(store_id,0)", "updated_at"),
        ("cache_live", "GreaterThan(delivered_at,2024-06-29T12:00)", "enqueued_at"),
        ("order_rejects", "EqualTo(product_type,simple)", "customer_email"),
        (
            "stock_days_of_cover",
            "GreaterThanOrEqual(created_at,2024-06-03T00:00)",
            "metadata",
        ),
        ("pick_ticket_records", "StringContains(name,PT_WSI)", "modified_at"),
        ("pick_ticket_retry_list", "EqualTo(route,picktickets)", "caller"),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    spark, sample_dir, plan_of, job, pushed_down, not_read
):
    plan = plan_of(all_jobs()[job](spark, sample_dir))
    assert pushed_down in " ".join(re.findall("PushedFilters: .*", plan))
    assert not_read not in " ".join(re.findall("ReadSchema: .*", plan))


@pytest.mark.parametrize(
    "job",
    [
        "order_line_items",
        "product_store_view",
        "reservation_report",
        "shop_broken_references",
        "warehouse_pick_list",
        "hot_lookup_skus_approx",
    ],
)
def test_large_tables_are_not_broadcast_or_cross_joined(
    without_broadcasts, sample_dir, plan_of, job
):
    plan = plan_of(all_jobs()[job](without_broadcasts, sample_dir))
    assert not re.findall("Broadcast|Cartesian|SinglePartition|Python", plan)


def test_reservation_report_pushes_down_stock_filter_and_prunes_columns(
    spark, sample_dir, plan_of
):
    shop = Shop(spark, sample_dir)
    assert "GreaterThan(qty,0" in plan_of(
        get_products_in_stock(shop.catalog, shop.stock)
    )
    assert "metadata" not in plan_of(
        all_jobs()["reservation_report"](spark, sample_dir)
    )


def test_recent_products_uses_top_k_without_global_sort(spark, sample_dir, plan_of):
    plan = plan_of(all_jobs()["recent_products"](spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_message_is_decoded_once(spark, sample_dir, plan_of):
    plan = plan_of(all_jobs()["cache_live"](spark, sample_dir))
    assert plan.count("unbase64(") == 1
    assert plan.count("regexp_extract_all(") == plan.count("from_json(") == 1


def test_read_matching_pushes_down_key_or_range_filter(spark, output_dir, plan_of):
    table = StoredTable(spark, output_dir, key=["at"], sorted_by="at")
    table.upsert(create_df(spark, [(TWO_HOURS_AGO,), (NOW,)], "at"))
    plan = plan_of(table.read_matching(create_df(spark, [(NOW,)], "at")))
    assert "EqualTo(at,2024-07-01T00:00)" in plan
    keys_over_limit = [
        (NOW + timedelta(seconds=n),) for n in range(MAX_IN_LIST_VALUES + 1)
    ]
    plan = plan_of(table.read_matching(create_df(spark, keys_over_limit, "at")))
    assert "GreaterThanOrEqual(at,2024-07-01T00:00)" in plan


def test_lookup_pushes_down_time_range_and_sorts_only_keys(spark, sample_dir, plan_of):
    requests = create_df(spark, [(1, "a", NOW)], "call_id sku called_at")
    deliveries = Shop(spark, sample_dir).deliveries
    plan = plan_of(get_candidate_writes(requests, deliveries, CACHE_TTL))
    assert "GreaterThanOrEqual(delivered_at,2024-06-29T12:00)" in plan
    assert "LessThanOrEqual(delivered_at,2024-07-01T00:00)" in plan
    with ScratchTables(spark) as scratch:
        _, misses = lookup_in_deliveries(requests, deliveries, CACHE_TTL, scratch)
        plan = plan_of(misses)
    assert "Window" in plan and "description" not in plan


def test_tickets_are_assembled_without_a_shuffle(spark, sample_dir, plan_of):
    assert "Exchange" not in plan_of(
        tickets(Shop(spark, sample_dir).read(EXPORT_FILES))
    )


def test_order_validation_and_assembly_do_not_rescan_items(spark, sample_dir):
    with ScratchTables(spark) as scratch:
        tables = OrderTables.of(Shop(spark, sample_dir)).with_lines_in(scratch)
        input_files = " ".join(documents(validate_headers(tables), tables).inputFiles())
    assert "sales_order_address" in input_files and not re.findall(
        "sales_order_item|catalog_", input_files
    )


def test_basket_pairs_shuffles_numeric_ids_without_reshuffling_baskets(
    spark, sample_dir, plan_of, shuffles_of
):
    pairs = all_jobs()["basket_pairs"](spark, sample_dir)
    assert re.search(r"hashpartitioning\(item_a#\d+L, item_b#\d+L", plan_of(pairs))
    assert not any("basket" in columns for columns in shuffles_of(pairs))


def test_order_lines_are_shuffled_without_product_descriptions_or_header_fields(
    without_broadcasts, sample_dir, shuffles_of
):
    for columns in shuffles_of(
        all_jobs()["order_line_items"](without_broadcasts, sample_dir)
    ):
        assert not {"order_id", "description"} <= columns
        assert not {"state", "status"} & columns


def test_ticket_reconciliation_pushes_down_order_id_range(
    without_broadcasts, add_rows, plan_of, shuffles_of
):
    # The ticket file is synthetic.
    headers = [header_record(f"T{order_id}", f"{order_id:09d}") for order_id in (3, 5)]
    data_dir = add_rows(
        map(order, range(9)), export_file("PT_WSI_1", "\n".join(headers))
    )
    differences = all_jobs()["pick_ticket_order_reconciliation"](
        without_broadcasts, data_dir
    )
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan_of(differences)))
    assert (
        "GreaterThanOrEqual(order_id,3), LessThanOrEqual(order_id,5)" in pushed_filters
    )
    for columns in shuffles_of(differences):
        assert not {"order_number", "order_id", "sku"} <= columns
