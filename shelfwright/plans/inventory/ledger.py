"""The reservation ledger: negative entries reserve stock for an order, positive ones release it."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    try_subtract,
    when,
)

from shelfwright.functions import json_text
from shelfwright.functions.numbers import to_amount, sum_amount
from shelfwright.functions.reuse import pushdown_barrier
from shelfwright.functions.times import DEFAULT_AS_OF, timestamp_ntz_lit
from shelfwright.operators.joins import lookup
from shelfwright.operators.ordered import (
    range_partition,
    lowest,
    with_running_aggregates,
    total,
)
from shelfwright.plans.orders.terms import FINISHED_STATES
from shelfwright.runtime.partitions import repartition_small_scan
from shelfwright.runtime.scratch import new_scratch_path
from shelfwright.sources.shop import Shop
from shelfwright.sources.stored import StoredTable

ORDER_PLACED = "order_placed"
COMPENSATION = "compensation"


def with_metadata(reservations: DataFrame) -> DataFrame:
    """Add `event_type` and `order_number` from each entry's JSON metadata, if it can be parsed."""
    parsed_metadata = json_text.parse_json_object(
        col("metadata"), ["event_type", "object_increment_id"]
    )
    return reservations.withColumn(
        "_members", pushdown_barrier(parsed_metadata)
    ).select(
        *reservations.columns,
        json_text.string_value(col("_members.event_type")).alias("event_type"),
        json_text.string_value(col("_members.object_increment_id")).alias(
            "order_number"
        ),
    )


def compute_running_balances(reservations: DataFrame) -> DataFrame:
    """Compute the per-SKU running `balance` and running minimum `lowest_balance` at each entry."""
    entries = reservations.select("reservation_id", "sku", "quantity", "created_at")
    entries = range_partition(entries, ["sku"], ["created_at", "reservation_id"])
    entries = with_running_aggregates(entries, ["sku"], balance=total(col("quantity")))
    entries = with_running_aggregates(
        entries, ["sku"], lowest_balance=lowest(col("balance"))
    )
    balance_cols = [
        to_amount(name).alias(name) for name in ("balance", "lowest_balance")
    ]
    return entries.select("reservation_id", "sku", *balance_cols)


def bucket_reservations_by_age(reservations: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate each SKU's outstanding reservations at `as_of` into age buckets."""
    quantity = col("quantity")
    reserved_since = col("since")

    def sum_reserved_if(condition: Column) -> Column:
        return sum_amount(when(condition, -col("net")))

    outstanding = (
        with_metadata(
            reservations.filter(col("created_at") <= timestamp_ntz_lit(as_of))
        )
        .filter(col("order_number").isNotNull())
        .groupBy("order_number", "sku")
        .agg(
            F.sum(quantity).alias("net"),
            F.min(when(quantity < 0, col("created_at"))).alias("since"),
        )
        .filter(col("net") < 0)
    )
    is_recent = reserved_since > timestamp_ntz_lit(as_of - timedelta(days=2))
    is_stale = reserved_since <= timestamp_ntz_lit(as_of - timedelta(days=14))
    return outstanding.groupBy("sku").agg(
        count("*").alias("holds"),
        F.min(reserved_since).alias("oldest_hold_at"),
        sum_reserved_if(is_recent).alias("held_under_2_days"),
        sum_reserved_if(~is_recent & ~is_stale).alias("held_2_to_14_days"),
        sum_reserved_if(is_stale).alias("held_14_days_or_more"),
    )


def find_unsettled_reservations(entries: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the compensation for each finished order number and SKU with a nonzero net quantity.

    An order number shared by multiple orders is finished only when all of them are.
    """
    is_finished = coalesce(col("state").isin(*FINISHED_STATES), lit(False))
    orders_by_number = orders.groupBy(col("increment_id").alias("order_number"))
    finished_orders = orders_by_number.agg(
        bool_and(is_finished).alias("finished")
    ).filter("finished")
    balances = entries.groupBy("order_number", "sku").agg(
        count("*").alias("entries"), (-sum_amount("quantity")).alias("compensation")
    )
    return lookup(
        balances.filter(col("compensation") != 0),
        finished_orders,
        "order_number",
        "left_semi",
    )


def build_compensating_entries(
    unsettled: DataFrame, ledger: DataFrame, as_of: datetime
) -> DataFrame:
    """Build ledger entries that offset the unsettled reservations.

    Generated IDs are negative and below every existing ID, so they can't collide with IDs the shop
    assigns later. If the range is exhausted, the ID is null.
    """
    min_id = ledger.agg(least(F.min("reservation_id"), lit(0))).scalar()
    metadata = struct(
        lit(COMPENSATION).alias("event_type"),
        lit("order").alias("object_type"),
        col("order_number").alias("object_increment_id"),
    )
    return unsettled.select(
        try_subtract(min_id, monotonically_increasing_id() + 1).alias("reservation_id"),
        "sku",
        col("compensation").alias("quantity"),
        json_text.to_json(metadata).alias("metadata"),
        timestamp_ntz_lit(as_of).alias("created_at"),
        lit(COMPENSATION).alias("event_type"),
        "order_number",
    )


def reservation_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ledger entry with its SKU's running balance and running minimum balance."""
    return compute_running_balances(Shop(spark, data_dir).reservations)


def reservation_aging(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report each SKU's outstanding reserved quantity by age, to identify stale reservations."""
    return bucket_reservations_by_age(
        repartition_small_scan(Shop(spark, data_dir).reservations), as_of
    )


def reservation_compensation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Compensate finished orders whose reservations don't net to zero, in a stored ledger copy.

    Reruns are idempotent: unsettled reservations are computed from the copy, which includes earlier
    compensations, so none is appended twice.
    """
    output_dir = output_dir or new_scratch_path(spark)
    shop = Shop(spark, data_dir)
    ledger = StoredTable(spark, f"{output_dir}/ledger")
    new_entries = repartition_small_scan(shop.reservations)
    existing_entries = ledger.read_existing()
    if existing_entries is not None:
        new_entries = new_entries.join(existing_entries, "reservation_id", "left_anti")
    # Widen the quantity type, since a single compensation can overflow the source type.
    ledger.append(
        with_metadata(new_entries).withColumn("quantity", to_amount("quantity"))
    )

    entries = ledger.read()
    has_order = col("order_number").isNotNull()
    StoredTable(spark, f"{output_dir}/entries_without_order").replace(
        entries.filter(~has_order)
    )
    unsettled = StoredTable(spark, f"{output_dir}/compensations").replace(
        find_unsettled_reservations(entries.filter(has_order), shop.orders)
    )
    ledger.append(build_compensating_entries(unsettled, entries, as_of))
    return unsettled
