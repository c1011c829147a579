"""Streaming jobs that detect oversold SKUs and orders whose stock wasn't reserved in time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from shelfwright.functions.numbers import to_amount, sum_amount
from shelfwright.operators.joins import lookup
from shelfwright.operators.ordered import (
    next_non_null,
    range_partition,
    with_running_aggregates,
    total,
)
from shelfwright.operators.spans import Span
from shelfwright.plans.inventory.ledger import ORDER_PLACED, with_metadata
from shelfwright.plans.inventory.stock import compute_stock_on_hand
from shelfwright.runtime.partitions import repartition_small_scan
from shelfwright.runtime.scratch import ScratchTables, new_scratch_path
from shelfwright.sources.schemas import ORDERS, RESERVATIONS
from shelfwright.sources.shop import Shop
from shelfwright.sources.stored import StoredTable
from shelfwright.streaming.runner import TriggerConfig, consume_stream

RESERVATION_DEADLINE = timedelta(minutes=10)


def compute_shortfalls(balances: DataFrame, on_hand: DataFrame) -> DataFrame:
    """Join each SKU's ledger balance to its stock. A positive `shortfall` means it is oversold."""
    return balances.join(on_hand, "sku", "left").select(
        "sku",
        to_amount("on_hand").alias("on_hand"),
        "reserved",
        (-(to_amount("on_hand") + col("reserved"))).alias("shortfall"),
        "last_entry_at",
    )


def union_orders_and_reservations(
    orders: DataFrame, reservations: DataFrame
) -> DataFrame:
    """Union the order and reservation streams so that they share a single checkpoint."""
    order_events = orders.select(
        col("entity_id").alias("order_id"), "increment_id", "created_at"
    )
    ledger_entries = reservations.select("created_at", "quantity", "metadata")
    return order_events.unionByName(ledger_entries, allowMissingColumns=True)


def orders_and_holds(df: DataFrame) -> DataFrame:
    """Extract events by `order_number`: orders have an `order_id`, stock holds a `quantity`."""
    is_hold = (col("event_type") == ORDER_PLACED) & col("order_number").isNotNull()
    order_number = coalesce("increment_id", "order_number").alias("order_number")
    events = with_metadata(df).filter(col("order_id").isNotNull() | is_hold)
    return events.select("order_id", order_number, "created_at", "quantity")


def aggregate_on_time_reservations(events: DataFrame, deadline: timedelta) -> DataFrame:
    """Aggregate each order's stock holds between its creation and the deadline, inclusive.

    Joining orders to holds would be quadratic for a heavily reused order number. Instead, this
    computes running totals per order number and takes their difference across each order's window.
    """
    event_time = col("created_at")
    sign = col("sign")
    is_hold = sign == 0
    signs = when(col("order_id").isNull(), array(lit(0))).otherwise(lit([-1, 1]))
    timeline = events.withColumn("sign", explode(signs))
    sort_time = when(sign == 1, event_time + lit(deadline)).otherwise(event_time)
    running_totals = with_running_aggregates(
        range_partition(
            timeline, ["order_number"], [sort_time, sign, "order_id", "quantity"]
        ),
        ["order_number"],
        holds=total(is_hold.cast("long")),
        held=total(col("quantity")),
        next_hold_at=next_non_null(when(is_hold, event_time)),
    )
    is_on_time = (sign == -1) & (col("next_hold_at") <= event_time + lit(deadline))
    return (
        running_totals.filter(~is_hold)
        .groupBy("order_id")
        .agg(
            F.sum(sign * col("holds")).alias("reservations"),
            sum_amount(sign * col("held").cast("decimal(27,4)")).alias("reserved"),
            F.min(when(is_on_time, col("next_hold_at"))).alias("first_reserved_at"),
        )
    )


def oversold_alert_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Stream the ledger and maintain a table of SKUs whose reservations exceed their stock.

    Spark's state store keeps one balance per SKU, and each batch emits only the updated balances.
    Stock levels are read once at job startup.
    """
    output_dir = output_dir or new_scratch_path(spark)
    shop = Shop(spark, data_dir)
    alerts = StoredTable(spark, f"{output_dir}/oversold_alerts", key=["sku"])
    balances = (
        shop.stream(RESERVATIONS, pace.files_per_batch)
        .groupBy("sku")
        .agg(
            sum_amount("quantity").alias("reserved"),
            F.max("created_at").alias("last_entry_at"),
        )
    )
    with ScratchTables(spark) as scratch:
        on_hand = scratch.write(
            compute_stock_on_hand(shop.product_entities, shop.stock)
        )

        def process_batch(updated_balances: DataFrame, batch: str) -> None:
            with ScratchTables(spark) as batch_scratch:
                shortfalls = batch_scratch.write(
                    compute_shortfalls(updated_balances, on_hand)
                )
                alerts.upsert(
                    shortfalls.filter(col("shortfall") > 0), batch, delete=shortfalls
                )

        consume_stream(balances, process_batch, output_dir, "oversold_alert", pace)
    return alerts.read()


def order_reservation_join_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deadline: timedelta = RESERVATION_DEADLINE,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Join the order and reservation streams, regardless of which side arrives first.

    An order with no reservations in the result had no stock reserved by the deadline.
    """
    output_dir = output_dir or new_scratch_path(spark)
    shop = Shop(spark, data_dir)
    event_log = StoredTable(
        spark, f"{output_dir}/orders_and_holds", sorted_by="created_at"
    )
    matches = StoredTable(spark, f"{output_dir}/order_reservations", key=["order_id"])

    def process_batch(df: DataFrame, batch: str) -> None:
        events = event_log.append(orders_and_holds(repartition_small_scan(df)), batch)
        existing = event_log.read_existing(before=batch)
        if existing is not None:
            # Reload stored orders that could match a new hold, plus all holds they could match.
            order_range = Span.of(events, "created_at").widened(before=deadline)
            pruned = existing.filter(
                order_range.widened(after=deadline).holds("created_at")
            )
            pruned = pruned.filter(
                col("order_id").isNull() | order_range.holds("created_at")
            )
            order_numbers = events.select("order_number").distinct()
            events = events.union(
                lookup(pruned, order_numbers, "order_number", "left_semi")
            )
        matches.upsert(aggregate_on_time_reservations(events, deadline), batch)

    streams = [
        shop.stream(table, pace.files_per_batch) for table in (ORDERS, RESERVATIONS)
    ]
    consume_stream(
        union_orders_and_reservations(*streams),
        process_batch,
        output_dir,
        "order_reservation",
        pace,
    )
    return matches.read()
